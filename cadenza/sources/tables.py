"""Readers for the Parquet tables the jobs take as input.

A data folder holds one Parquet file (or folder) per table:

- ``playlists``: training records as read from slice files (nested tracks);
- ``slice_info``: one header row per training slice file;
- ``challenge_playlists``: partial query playlists (the seeds);
- ``holdout_playlists``: the complete query playlists;
- ``submission_lines``: raw submission text, one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAYLISTS = "playlists"
SLICE_INFO = "slice_info"
CHALLENGE = "challenge_playlists"
HOLDOUT = "holdout_playlists"
SUBMISSION_LINES = "submission_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAYLISTS)


def slice_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SLICE_INFO)


def challenge(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHALLENGE)


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOLDOUT)


def submission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBMISSION_LINES)
