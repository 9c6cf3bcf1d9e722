"""Cheapest repair of conversations whose turns break the expected order of roles.

A conversation is well formed if it is empty, or an optional system turn followed
by pairs of a user and an assistant turn.  A turn may be kept, deleted or given
another role, and empty turns may be inserted, each at a cost.

The repair is a weighted parse.  The grammar is in Chomsky normal form: symbol
``(start, end)`` derives the spans that lead from one place in the pattern to
another, and every binary rule joins two spans that meet.  A span's cell holds
the cheapest edits for each symbol, closed under insertion, as (cost, audit); of
equal costs the smaller audit wins.  Cells are combined bottom-up by span length.
Since symbols say where a span begins and ends in the pattern, every way to split
a span leads to the same cell, and one is enough.  So long conversations are cut
into blocks that different tasks parse, and cells of blocks are combined in turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.ranking import dense_index
from cadenza.llm.text import SEPARATOR_CHARS
from cadenza.sources.workspace import write_table

#: Places in the pattern: before everything, then after a turn of each role.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The steps that a role's initial allows.
STEPS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
#: Costs of edits, and of a cut-off turn that is not deleted.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Turns that one task parses at once, and blocks that are combined at once.
BLOCK_TURNS, BLOCKS = 256, 64

Cell = dict[tuple[int, int], tuple[int, str]]


class Span(NamedTuple):
    """A run of turns: its outer roles, neighbouring roles out of order, and its cell."""

    first: str
    last: str
    illegal: int
    cell: Cell


def _least(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, edits in options:
        if symbol not in cell or edits < cell[symbol]:
            cell[symbol] = edits
    return cell


def _joined(left: Cell, right: Cell) -> Cell:
    return _least(
        ((start, end), (cost + more, audit + rest))
        for (start, middle), (cost, audit) in left.items()
        for (other, end), (more, rest) in right.items()
        if middle == other
    )


def _insertions() -> Cell:
    """Edits that only insert turns between two places."""
    none = {(place, place): (0, "") for place in range(4)}
    one = none | {step: (INSERT, "I") for role in "ua" for step in STEPS[role]}
    return _joined(one, _joined(one, one))


_INSERTED = _insertions()


@lru_cache(maxsize=None)
def turn_span(role: str, fault: str) -> Span:
    """One turn by its role's initial and fault: ``d`` (to be deleted), ``t`` (cut off) or ``-``."""
    options = [((place, place), (DELETE, "D")) for place in range(4)]
    if fault != "d":
        extra = CUT_OFF if fault == "t" else 0
        options += [(step, (extra, "K")) for step in STEPS.get(role, ())]
        options += [(step, (REROLE + extra, "R")) for new in "ua" for step in STEPS[new]]
    return Span(role, role, 0, _joined(_joined(_INSERTED, _least(iter(options))), _INSERTED))


def joined_spans(spans: Sequence[Span]) -> Span:
    """The span of neighbouring ``spans``, combined two by two."""
    while len(spans) > 1:
        pairs = zip(spans[::2], spans[1::2])
        joined = [
            Span(a.first, b.last, a.illegal + b.illegal + (a.last + b.first not in ("su", "ua", "au")), _joined(a.cell, b.cell))
            for a, b in pairs
        ]
        spans = joined + list(spans[len(joined) * 2 :])
    return spans[0]


@lru_cache(maxsize=100_000)
def parsed(turns: str) -> Span:
    """The span of turns that are given as initial and fault, one after another."""
    return joined_spans([turn_span(*turns[i : i + 2]) for i in range(0, len(turns), 2)])


def cheapest(span: Span) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    return min(span.cell[START, end] for end in (START, ASSISTANT) if (START, end) in span.cell)


def edits(audit: str) -> list[tuple[str, str, int | None]]:
    """Each edit with the role of its turn (empty if deleted) and the number of the turn that it takes, if any."""
    made = len(audit) - audit.count("D")
    # Pairs of turns are even in number, so one more is a system turn, which comes first.
    roles = iter((["system"] if made % 2 else []) + ["user", "assistant"] * (made // 2))
    found, turn = [], 0
    for edit in audit:
        found.append((edit, "" if edit == "D" else next(roles), None if edit == "I" else turn))
        turn += edit != "I"
    return found


_EDITS = "array<struct<edit: string, role: string, turn_no: long>>"
_CELL = "array<struct<start: int, end: int, cost: long, audit: string>>"
_SPAN = f"struct<first: string, last: string, illegal: long, cell: {_CELL}>"


def _row(span: Span) -> tuple:
    return (*span[:3], [(*symbol, *edit) for symbol, edit in span.cell.items()])


def _parsed_block(turns: str):
    return _row(parsed(turns))


def _joined_blocks(blocks):
    spans = [Span(*block[:3], {tuple(symbol[:2]): tuple(symbol[2:]) for symbol in block[3]}) for block in blocks]
    return _row(joined_spans(spans))


def _cheapest(span):
    return cheapest(Span(*span[:3], {tuple(symbol[:2]): tuple(symbol[2:]) for symbol in span[3]}))


class Repaired(NamedTuple):
    """``conversations``: faults and repair of each.  ``turns``: what the repairs leave, in order."""

    conversations: DataFrame
    turns: DataFrame


def _in_order(number: str, value: str) -> Column:
    """The values of a group, ordered by their numbers."""
    return F.transform(F.array_sort(F.collect_list(F.struct(number, value))), lambda item: item[value])


def repair_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> Repaired:
    """Find and apply the cheapest edits that bring every conversation into order.

    ``conversations`` has one row each: ``conv_id``, ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate`` and ``truncated`` (turns by their first
    fault), ``illegal`` (neighbouring roles out of order), ``cost`` and ``audit``
    (initials of Keep, Delete, Rerole and Insert).  ``turns`` has ``conv_id``,
    ``step``, ``edit``, ``role`` and ``text`` of every turn after the repair.

    Blank turns and later copies of a role and text are always deleted.  Turns
    are ordered by number, nulls first, then by role and a hash of the text.
    Null roles and texts are read as empty, and turns without a conversation
    form one of their own.  An empty table gives empty results; other columns
    are ignored.
    """
    texts = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("digest", F.unhex(F.md5("text")))
    last = F.substring(F.rtrim("text", F.lit(SEPARATOR_CHARS)), -1, 1)
    found = texts.select("conv_id", "turn", "role", "digest", last.alias("last"))
    placed = _placed(found)

    blank, copy, cut = F.col("last") == "", F.col("place") > F.col("first_copy"), ~F.col("last").isin(*".!?")
    fault = F.when(blank, "blank").when(copy, "duplicate").when(cut, "truncated")
    placed = write_table(placed.withColumn("fault", fault).drop("last", "first_copy"), "conversation-turns")
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = placed.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
    )
    best = F.udf(_cheapest, "struct<cost: long, audit: string>", useArrow=True)
    repairs = _spans(placed).select("conv_id", F.col("span.illegal").alias("illegal"), best("span").alias("best"))
    repairs = write_table(repairs.select("conv_id", "illegal", "best.cost", "best.audit"), "conversation-repairs")
    conversations = counts.join(repairs.withColumnRenamed("conv_id", "repaired_id"), F.expr("conv_id <=> repaired_id"))
    return Repaired(conversations.drop("repaired_id"), _applied(repairs, placed, texts))


def _placed(found: DataFrame) -> DataFrame:
    """Turns with their number in their conversation, from 0, and the place of their first copy."""
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    ordered = write_table(dense_index(found, order, "place"), "ordered-turns")
    firsts = ordered.groupBy(F.col("conv_id").alias("first_id")).agg(F.min("place").alias("first_place"))
    copies = (
        ordered.groupBy(F.col("conv_id").alias("copy_id"), F.col("role").alias("copy_role"), F.col("digest").alias("copy_digest"))
        .agg(F.min("place").alias("first_copy"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    same = F.expr("conv_id <=> copy_id AND role = copy_role AND digest = copy_digest")
    return (
        ordered.join(firsts, F.expr("conv_id <=> first_id"))
        .join(copies, same, "left")
        .withColumn("turn_no", F.col("place") - F.col("first_place"))
        .select("conv_id", "turn", "role", "digest", "last", "place", "turn_no", "first_copy")
    )


def _spans(placed: DataFrame) -> DataFrame:
    """``conv_id`` and ``span``: every conversation parsed, block by block."""
    parsed_block, joined_blocks = (F.udf(f, _SPAN, useArrow=True) for f in (_parsed_block, _joined_blocks))
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    fault = F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "d").otherwise("-")
    coded = placed.select("conv_id", "turn_no", F.concat(initial, fault).alias("code"))
    codes = F.array_join(_in_order("turn_no", "code"), "")
    blocks = coded.groupBy("conv_id", F.expr(f"turn_no div {BLOCK_TURNS}").alias("block")).agg(codes.alias("codes"))
    spans = write_table(blocks.select("conv_id", "block", parsed_block("codes").alias("span")), "parsed-blocks")
    last = spans.agg(F.max("block")).first()[0] or 0
    while last:
        merged = spans.groupBy("conv_id", F.expr(f"block div {BLOCKS}").alias("block")).agg(
            _in_order("block", "span").alias("spans")
        )
        spans = write_table(merged.select("conv_id", "block", joined_blocks("spans").alias("span")), "joined-blocks")
        last //= BLOCKS
    return spans


def _applied(repairs: DataFrame, placed: DataFrame, texts: DataFrame) -> DataFrame:
    """The turns that remain, with their texts.  Of equal turns only the first ever does."""
    steps = repairs.select("conv_id", F.posexplode(F.udf(edits, _EDITS, useArrow=True)("audit")).alias("step", "made")).where("made.edit != 'D'")
    steps = steps.select("conv_id", "step", "made.edit", F.col("made.role").alias("new_role"), "made.turn_no")
    kept = placed.select(F.col("conv_id").alias("old_id"), F.col("turn_no").alias("old_no"), "role", "digest")
    steps = steps.join(kept, F.expr("conv_id <=> old_id AND turn_no = old_no"), "left")
    sources = texts.select(F.col("conv_id").alias("text_id"), F.col("role").alias("text_role"), F.col("digest").alias("text_digest"), "text")
    sources = sources.dropDuplicates(["text_id", "text_role", "text_digest"])
    same = F.expr("conv_id <=> text_id AND role = text_role AND digest = text_digest")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
    return steps.join(sources, same, "left").select(
        "conv_id", "step", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, joined by line ends.

    A digest reads its text in order, so one task reads a whole conversation;
    it holds one batch of turns at a time.
    """
    schema = pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conversation != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.record_batch([pa.array([row[i] for row in done], schema.types[i]) for i in (0, 1)], schema=schema)
        if digest is not None:
            yield pa.record_batch([pa.array([value], kind) for value, kind in zip((current, digest.hexdigest()), schema.types)], schema=schema)

    lines = turns.select(F.col("conv_id").cast("long"), "step", F.concat_ws(":", "role", "text").alias("line"))
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "line")
    return in_order.mapInArrow(read, "conv_id long, sha256 string")
