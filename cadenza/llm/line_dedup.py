"""Removal of passages that an earlier document already holds.

1. A text is read as lines of ``min_words`` words.  They begin where the words
   themselves say so: at the smallest hash among every ``SPAN`` possible lines in a
   row.  So a repeated passage has the same lines wherever it stands and however it
   is wrapped, and any ``min_words + SPAN - 1`` words in a row hold a line.
2. Few lines occur in two documents.  Each of those leads from a document to the
   earliest one that has it, so any number of copies gives one pair each.
3. Patience diff aligns the lines of a pair: lines that both texts have once, in
   the longest order that they share.  Aligned lines grow word by word into common
   blocks, and lines outside of them are aligned anew until none is left.
4. The blocks go from the later document.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import broadcast_up_to
from cadenza.sources.workspace import write_table

SPAN = 21
_WORD = re.compile(r"\s*\S+\s*")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_RANGES = "array<struct<first: int, end: int>>"


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` words in a row, from the unsigned hashes of the words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * np.cumprod(np.full(len(words), _MIX)), out=sums[1:])
    # Divided by the factor of its first word, a window has the same hash at every place.
    hashes = (sums[size:] - sums[:-size]) * np.cumprod(np.full(len(words) - size + 1, _UNMIX))
    return (hashes ^ (hashes >> np.uint64(31))) * _MIX


def _of_every(values: np.ndarray, span: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``span`` values in a row."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values, width = choose(values[:-step], values[step:]), width + step
    return values


def lines(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the lines of a text, from the hashes of its words."""
    windows = window_hashes(words, size)
    span = min(SPAN, len(windows))
    if not span:
        return np.zeros(0, np.int64), windows
    least = _of_every(windows, span, np.minimum)
    edge = np.zeros(span - 1, np.uint64)
    # A line is the smallest of some row of windows if none of those around it has a greater smallest one.
    found = np.flatnonzero(_of_every(np.concatenate([edge, least, edge]), span, np.maximum) == windows)
    return found, windows[found]


def longest_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by their first places, in which the second places never fall."""
    ends, last, before = [], [], []
    for number, (_, place) in enumerate(pairs):
        pile = bisect_right(ends, place)
        ends[pile : pile + 1], last[pile : pile + 1] = [place], [number]
        before.append(last[pile - 1] if pile else None)
    order, number = [], last[-1] if last else None
    while number is not None:
        order.append(pairs[number])
        number = before[number]
    return order[::-1]


def _equal(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two texts share from their start."""
    size = min(len(one), len(other))
    different = one[:size] != other[:size]
    return int(different.argmax()) if different.any() else size


def _in_turn(left: list[tuple[int, int]], there: dict[int, list[int]]) -> list[tuple[int, int]]:
    """Lines that a text repeats, each with the same copy in the other text, or with its last one."""
    copy: Counter[int] = Counter()
    pairs = []
    for place, line in left:
        pairs.append((place, there[line][min(copy[line], len(there[line]) - 1)]))
        copy[line] += 1
    return pairs


def common_blocks(later: np.ndarray, earlier: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """First and end places of the blocks of ``later`` that patience diff aligns with ``earlier``."""
    there: dict[int, list[int]] = {}
    for place, line in zip(*(side.tolist() for side in lines(earlier, min_words))):
        there.setdefault(line, []).append(place)
    left = [(place, line) for place, line in zip(*(side.tolist() for side in lines(later, min_words))) if line in there]
    blocks, found = [], np.zeros(len(later), bool)
    while left:
        times = Counter(line for _, line in left)
        pairs = [(place, there[line][0]) for place, line in left if times[line] == len(there[line]) == 1]
        end = 0
        for place, other in longest_order(pairs or _in_turn(left, there)):
            if place >= end:
                first = place - _equal(later[:place][::-1], earlier[:other][::-1])
                end = place + _equal(later[place:], earlier[other:])
                blocks.append((first, end))
                found[first:end] = True
        missing = np.concatenate([[0], np.cumsum(~found)]).tolist()
        left = [(place, line) for place, line in left if missing[place] < missing[place + min_words]]
    return blocks


def _word_hashes(text: str) -> np.ndarray:
    """32 bits a word, since only many words in a row are ever compared."""
    return np.fromiter(map(xxhash.xxh32_intdigest, text.split()), np.uint32)


def _lines_of_texts(min_words: int):
    schema = pa.schema({"id": pa.int64(), "lines": pa.list_(pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (lines(_word_hashes(text.as_py()), min_words)[1] for text in batch.column("content"))
            rows = [np.unique(hashes).view(np.int64) for hashes in found]
            yield pa.record_batch([batch.column("id"), pa.array(rows, schema.field("lines").type)], schema=schema)

    return read


def _hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"id": pa.int64(), "digest": pa.int64(), "words": pa.list_(pa.int32())})
    for batch in batches:
        rows = [_word_hashes(text.as_py()).view(np.int32) for text in batch.column("content")]
        yield pa.record_batch([batch.column("id"), batch.column("digest"), pa.array(rows, pa.list_(pa.int32()))], schema=schema)


def _aligned(min_words: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (map(lambda side: side.values.to_numpy(), batch.column(name)) for name in ("words", "earlier"))
            blocks = [
                [{"first": first, "end": end} for first, end in common_blocks(later.view(np.uint32), earlier.view(np.uint32), min_words)]
                for later, earlier in zip(*sides)
            ]
            ranges = pa.array(blocks, pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()})))
            yield pa.record_batch([batch.column("id"), batch.column("digest"), ranges], names=["id", "digest", "blocks"])

    return align


def repeated_blocks(docs: DataFrame, min_words: int = 30, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``digest`` and ``blocks``: ranges of the words of each document that earlier documents hold.

    Documents are ordered by id.  Only those that repeat something have a row.
    ``digest`` is the ``xxhash64`` of the text that was compared.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    texts = texts.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("content"))
    found = write_table(texts.select("id", "content").mapInArrow(_lines_of_texts(min_words), "id long, lines array<long>"), "text-lines")
    found = found.select("id", F.explode("lines").alias("line"))
    shared = found.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    shared = write_table(shared.select("line", "first"), "shared-lines")
    pairs = write_table(found.join(shared, "line").where("first < id").select("id", "first").distinct(), "text-pairs")
    paired = write_table(pairs.select(F.explode(F.array("id", "first")).alias("id")).distinct(), "paired-ids")
    # Written, so that both joins read a table and Spark can split a document that many others repeat.
    words = texts.join(broadcast_up_to(paired), "id", "left_semi").mapInArrow(_hashed_words, "id long, digest long, words array<int>")
    words = words.groupBy("id").agg(F.min("digest").alias("digest"), F.min_by("words", "digest").alias("words"))
    words = write_table(words, "paired-words")
    earlier = words.select(F.col("id").alias("first"), F.col("words").alias("earlier"))
    both = words.join(broadcast_up_to(pairs), "id").join(earlier, "first").select("id", "digest", "words", "earlier")
    blocks = both.mapInArrow(_aligned(min_words), f"id long, digest long, blocks {_RANGES}").where(F.size("blocks") > 0)
    return blocks.groupBy("id", "digest").agg(F.flatten(F.collect_list("blocks")).alias("blocks"))


def remove_repeated_lines(
    docs: DataFrame, min_words: int = 30, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated passages cut from the later of two documents.

    All rows and columns stay; ``words_removed`` is added (or replaced), and the
    first copy of each passage stays in place.  A text that is repeated whole becomes
    empty.  Null and empty texts, and rows without an id, are left as they are.
    Of different texts with one id, only the one with the smallest hash is compared
    and cut.  An empty table gives an empty result.
    """
    blocks = write_table(repeated_blocks(docs, min_words, id_col, text_col), "repeated-blocks")

    def without(text: str | None, blocks: list[dict[str, int]] | None):
        if text is None:
            return None, 0
        words, gone = _WORD.findall(text), set()
        for block in blocks:
            gone.update(range(block["first"], block["end"]))
        return "".join(word for place, word in enumerate(words) if place not in gone), len(gone)

    # As one column, the columns of ``docs`` may have any names.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("digest"))
    joined = rows.join(broadcast_up_to(blocks, 200_000), ["id", "digest"], "left")
    # Only texts that change are handed to Python.
    affected = F.when(F.col("blocks").isNotNull(), F.col("row")[text_col])
    # Marked so that later filters on the result do not run the function a second time.
    cut = F.udf(without, "struct<text string, removed int>", useArrow=True).asNondeterministic()
    changed = joined.select("row", cut(affected, F.col("blocks")).alias("new"))
    new_text = F.coalesce("new.text", F.col("row")[text_col])
    columns = [(new_text if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns if name != "words_removed"]
    return changed.select(*columns, F.col("new.removed").alias("words_removed"))
