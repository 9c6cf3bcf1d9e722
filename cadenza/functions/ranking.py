"""Per-key top-k and global ranking helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.sources.workspace import write_table

_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def ensure_group_limit(spark: SparkSession, n: int) -> None:
    """Let Spark plan a partial top-``n`` before the shuffle of a window.

    Spark cuts each group to its first ``n`` rows on the map side
    (``WindowGroupLimit``) only when ``n`` is at most this threshold.  The
    cut keeps a hot key from shipping all of its rows to one task, so the
    threshold is raised, never lowered.
    """
    current = int(spark.conf.get(_LIMIT_CONF, "1000"))
    if n > current:
        spark.conf.set(_LIMIT_CONF, str(n))


def topk(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each key group in ``order``, numbered 1..n.

    ``order`` must end in a unique column so that ties are broken the same
    way on every run.  ``n=None`` keeps every row and only numbers them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is None:
        return ranked
    ensure_group_limit(df.sparkSession, n)
    return ranked.where(F.col(rank_col) <= F.lit(n))


def topk_split(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    buckets: Column,
    spread_by: Column,
    rank_col: str = "rank",
) -> DataFrame:
    """``topk`` for groups that may be very large, in two exact steps.

    A group is first cut to its best ``n`` rows inside each of ``buckets``
    hash buckets of ``spread_by`` (one task per bucket), then to its best
    ``n`` over the bucket winners.  The best ``n`` of a group are always
    among the best ``n`` of their buckets, so the result equals ``topk``;
    but no task sorts more than one bucket of a hot group.  ``buckets`` is a
    per-row count, normally derived from the group size.
    """
    bucket = F.pmod(F.xxhash64(spread_by), buckets.cast("long")).cast("int")
    first = topk(df.withColumn("_bucket", bucket), [*keys, "_bucket"], order, n, rank_col="_bucket_rank")
    return topk(first.drop("_bucket", "_bucket_rank"), keys, order, n, rank_col=rank_col)


def bounded_rank(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole frame in ``order``, numbered 1..n.

    Spark plans the limit as a distributed ``TakeOrderedAndProject``; only
    the ``n`` survivors are numbered, so ``n`` bounds the single-task work.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def dense_index(df: DataFrame, order: Sequence[Column], index_col: str = "idx") -> DataFrame:
    """Number every row 0..count-1 in ``order`` without a single-task sort.

    The frame is range-partitioned and sorted, written once so that the
    partitioning is fixed, then each row gets its position inside its
    partition plus the number of rows in all earlier partitions.  Only the
    per-partition counts, one row per partition, meet in one place.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_part", F.spark_partition_id())
    ordered = ordered.withColumn("_mono", F.monotonically_increasing_id())
    ordered = write_table(ordered, "dense-index")
    # monotonically_increasing_id puts the partition in the upper 31 bits.
    local = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, (F.col("_offset") + local).cast("long"))
        .drop("_part", "_mono", "_offset")
    )
