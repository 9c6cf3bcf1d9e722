"""Partitioning of frames that fan out in the next join.

Adaptive execution merges small shuffle outputs into few tasks.  That is
right for most stages, but wrong for a small frame whose every row turns
into many rows in the next join (a query's neighbours joined to their
tracks, a track's sampled playlists joined to their tracks): the merged
task would then do all of the fan-out alone.  Such frames are hashed into
the session's configured number of shuffle partitions, which adaptive
execution keeps as requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffle_partitions(df: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` hashed on ``cols`` into the configured number of partitions."""
    return df.repartition(shuffle_partitions(df), *cols)
