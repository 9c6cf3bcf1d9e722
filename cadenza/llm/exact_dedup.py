"""Exact deduplication by content hash.

Rows are grouped by a 128-bit hash of their normalised text, so only ids and
hashes are shuffled for the grouping.  Within every group of two or more rows
the bytes are then compared: the smallest and the largest text of the group
must be the same.  Both are found by a partial aggregation, so a group of any
size sends one row per task.  Should a hash ever cover different texts, its
rows are grouped by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import single_spaced
from cadenza.sources.workspace import write_table


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_fn: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Find the documents whose texts are the same but for white space.

    Returns one row per input row: ``id``, ``keep_id`` (the smallest id with
    that text), ``group_size`` (rows with that text), ``kept`` and
    ``text_sha256`` (of the normalised text, lower-case hex).

    A null text counts as empty, and all empty texts are copies of each other.
    Rows without an id are never kept while a copy has one.  Rows that share
    both id and text are copies of which all report ``kept``, as nothing tells
    them apart.  An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), single_spaced(F.col(text_col)).alias("content"))
    hashed = texts.select("id", "content", hash_fn(F.col("content")).alias("digest"))
    prints = write_table(
        hashed.select("id", "digest", F.sha2("content", 256).alias("text_sha256")), "content-hashes"
    )
    groups = prints.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))

    repeated = groups.where("group_size > 1").select("digest")
    mixed = write_table(
        hashed.join(repeated, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("content").alias("first"), F.max("content").alias("last"))
        .where("first != last")
        .select("digest"),
        "hash-collisions",
    )
    result = _members(prints, groups, ["digest"])
    if mixed.isEmpty():
        return result
    colliding = hashed.join(mixed, "digest", "left_semi").withColumn("text_sha256", F.sha2("content", 256))
    by_text = colliding.groupBy("digest", "content").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    apart = _members(prints.join(mixed, "digest", "left_anti"), groups, ["digest"])
    return apart.unionByName(_members(colliding, by_text, ["digest", "content"]))


def _members(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(groups, keys).select(
        "id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )
