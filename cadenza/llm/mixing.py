"""Mixing document sources to target weights.

The documents of each source are dealt into blocks by a hash of their ids.
A source's target says how many whole copies of all its blocks the mix takes
and how many words of one more pass.  That pass takes blocks in random order,
and of the last one only the documents that fit the target.

A splitting tree then shares the taken blocks out among the output shards.  At
each node a multivariate hypergeometric draw decides how many blocks of every
source go left, so all quotas are exact and every shard is a fair sample of
the mix.  Shards take disjoint runs of each source's blocks in random order
and shuffle their documents.

Random choices are hashes and seeded draws, so a rerun gives the same mix.
Text is never moved: blocks, quotas and shards are worked out on ids and sizes.
The driver sees one row per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import broadcast_up_to
from cadenza.llm.text import words
from cadenza.sources.workspace import write_table


class Source(NamedTuple):
    """What the mix takes of one source, in words and blocks."""

    number: int
    source: str | None
    source_size: int
    target: float
    copies: int
    rest: float
    n_blocks: int


class Mix(NamedTuple):
    """``sizes``: every document with its source's figures.  ``rows``: the mix, a row per copy."""

    sizes: DataFrame
    rows: DataFrame


def share_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Split the sum of ``sizes`` by weight, where no part exceeds ``max_repeats`` times its size.

    What a full part cannot take is shared among the others by weight, until none is above its limit.
    """
    targets = [0.0] * len(sizes)
    left, still_open = float(sum(sizes)), [i for i, size in enumerate(sizes) if size]
    while still_open:
        weight = sum(weights[i] for i in still_open)
        full = [i for i in still_open if left * weights[i] / weight > max_repeats * sizes[i]]
        for i in full or still_open:
            targets[i] = float(max_repeats * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        still_open = [i for i in still_open if i not in full]
    return targets


def shard_quotas(counts: np.ndarray, n_shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by a splitting tree."""
    if n_shards == 1:
        return counts.reshape(1, -1)
    left_shards = n_shards // 2
    n_left = int(counts.sum()) * left_shards // n_shards
    draw = np.random.default_rng([seed, n_shards, int(counts.sum())])
    left = draw.multivariate_hypergeometric(counts, n_left, method="marginals")
    return np.vstack(
        [shard_quotas(left, left_shards, 2 * seed), shard_quotas(counts - left, n_shards - left_shards, 2 * seed + 1)]
    )


def _fill_room(block: pd.DataFrame) -> pd.DataFrame:
    """Documents of the last block of a source's partial pass: in random order, each that still fits."""
    block = block.sort_values(["chance", "id"])
    room, fits = float(block["room"].iloc[0]), []
    for size in block["size"]:
        fits.append(size <= room)
        room -= size * fits[-1]
    return block[fits].drop(columns="chance")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: float = 3,
    block_words: int = 100_000,
    shard_words: int = 20_000_000,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Draw a mix as large as ``docs`` in which sources are present by weight.

    Sources in code point order, null last, get ``weights`` in turn.  A
    source is repeated ``max_repeats`` times at most, and others take its excess.

    ``sizes`` has one row per input row: ``id``, ``size`` (words),
    ``source_size`` and ``target`` (of its source).  ``rows`` has one row per
    document and copy: ``shard``, ``position``, ``id``, ``size``.

    Null and empty texts have size 0 and go where their block goes.  Rows that
    share an id go together; rows without an id are one such group.  An empty
    table gives an empty mix; other columns are ignored.
    """
    spark = docs.sparkSession
    sized = write_table(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.size(words(F.col(text_col))).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in totals]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(totals))], max_repeats)
    sources = []
    for number, (row, target) in enumerate(zip(totals, targets)):
        copies = int(target // row["size"]) if row["size"] else 0
        rest = target - copies * row["size"]
        n_blocks = row["size"] // block_words + row["docs"] // block_words + 1
        sources.append(Source(number, row["source"], row["size"], target, copies, rest, n_blocks))
    schema = "number int, source string, source_size long, target double, copies int, rest double, n_blocks long"
    known = F.broadcast(spark.createDataFrame(sources, schema))
    placed = (
        sized.join(known, sized["source"].eqNullSafe(known["source"]))
        .drop("source")
        .withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), "n_blocks"))
    )

    in_order = Window.partitionBy("number").orderBy(F.xxhash64("number", "block", F.lit(seed)), "block")
    blocks = placed.groupBy("number", "block", "copies", "rest").agg(F.sum("size").alias("words"))
    blocks = blocks.withColumn("room", F.col("rest") - F.sum("words").over(in_order) + F.col("words"))
    extra = (F.col("room") > 0).cast("int")
    draws = blocks.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(int(max_repeats) + 1)))).where(
        F.col("copy") <= F.col("copies") + extra
    )
    by_chance = Window.partitionBy("number").orderBy(F.xxhash64("block", "copy", F.lit(seed)), "block", "copy")
    draws = draws.select(
        "number",
        "block",
        "copy",
        F.when((F.col("copy") > F.col("copies")) & (F.col("room") < F.col("words")), F.col("room")).alias("room"),
        F.row_number().over(by_chance).alias("turn"),
    )
    draws = write_table(draws, "block-draws")

    counts = np.zeros(len(sources), dtype=np.int64)
    for row in draws.groupBy("number").count().collect():
        counts[row["number"]] = row["count"]
    n_shards = max(1, round(sum(targets) / shard_words))
    ends = shard_quotas(counts, n_shards, seed).cumsum(axis=0)

    @F.pandas_udf("int")
    def shard_of(number: pd.Series, turn: pd.Series) -> pd.Series:
        shards = np.zeros(len(number), dtype=np.int32)
        for source in number.unique():
            own = (number == source).to_numpy()
            shards[own] = np.searchsorted(ends[:, source], turn[own])
        return pd.Series(shards)

    dealt = write_table(draws.withColumn("shard", shard_of("number", "turn")).drop("turn"), "shard-draws")
    members = placed.select("id", "size", "number", "block").join(broadcast_up_to(dealt), ["number", "block"])
    partial = members.where("room IS NOT NULL").withColumn("chance", F.xxhash64("id", F.lit(seed)))
    filled = partial.groupBy("number", "block").applyInPandas(_fill_room, members.schema)
    taken = members.where("room IS NULL").unionByName(filled)
    in_shard = Window.partitionBy("shard").orderBy(F.xxhash64("id", "copy", F.lit(seed)), "id", "copy")
    rows = taken.select("shard", F.row_number().over(in_shard).alias("position"), "id", "size", "copy")
    return Mix(placed.select("id", "size", "source_size", "target"), rows)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns."""
    taken = mix_sources(docs, id_col=id_col, **options).rows.groupBy("id").agg(F.max("copy").alias("mix_copies"))
    taken = write_table(taken, "mixed-ids").withColumnRenamed("id", "mix_id")
    kept = docs.join(broadcast_up_to(taken), F.col(id_col).eqNullSafe(F.col("mix_id")))
    repeated = kept.withColumn("mix_copies", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
    return repeated.select(*(docs[name] for name in docs.columns))
