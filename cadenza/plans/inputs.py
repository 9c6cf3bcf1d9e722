"""The frames every model and evaluation starts from, built once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from cadenza.operators import evaluation as ev
from cadenza.operators import prepare as prep
from cadenza.sources import tables
from cadenza.sources.workspace import write_table


def persist_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    The written table cuts the lineage, survives lost executors and is read
    by later stages without recomputing its inputs.
    """
    return write_table(df, name)


class ModelInputs:
    """Training cells, frequencies, the pool and the query side.

    ``persist=True`` writes the cell table once and reuses it; every other
    frame is a lazy plan over it.
    """

    def __init__(
        self,
        spark: SparkSession,
        playlists: DataFrame,
        challenge: DataFrame,
        holdout: DataFrame | None = None,
        persist: bool = False,
    ) -> None:
        self.spark = spark
        self.playlists = playlists
        self.challenge = challenge
        self.holdout = holdout
        self.persist = persist

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, persist: bool = False) -> "ModelInputs":
        return cls(
            spark,
            tables.playlists(spark, data_dir),
            tables.challenge(spark, data_dir),
            tables.holdout(spark, data_dir),
            persist=persist,
        )

    @cached_property
    def cells(self) -> DataFrame:
        cells = prep.interactions(self.playlists)
        return persist_table(cells, "interactions") if self.persist else cells

    @cached_property
    def frequency(self) -> DataFrame:
        return prep.track_frequency(self.cells)

    @cached_property
    def coded(self) -> prep.CodedPlaylists:
        """Track numbers and playlists as lists of them, written once."""
        return prep.coded_playlists(self.cells, self.frequency)

    @property
    def n_playlists(self) -> Column:
        return prep.training_size(self.playlists).scalar()

    def pool(self, size: int | None = 10_000) -> DataFrame:
        return prep.popularity_ranking(self.frequency, size)

    @cached_property
    def norms(self) -> DataFrame:
        return prep.playlist_norms(self.playlists, self.cells)

    @cached_property
    def query_ids(self) -> DataFrame:
        return prep.queries(self.challenge)

    @cached_property
    def seeds(self) -> DataFrame:
        return prep.seed_rows(self.challenge)

    @cached_property
    def query_seeds(self) -> DataFrame:
        return prep.query_seeds(self.challenge)

    @cached_property
    def known(self) -> DataFrame:
        return prep.known_seeds(self.seeds, self.frequency)

    @cached_property
    def seed_tracks(self) -> DataFrame:
        """Distinct known seed tracks with their ``df``."""
        return self.known.select("track_uri", "df").distinct()

    @cached_property
    def gold(self) -> DataFrame:
        if self.holdout is None:
            raise ValueError("no holdout playlists given")
        return ev.gold_holdout(self.holdout, self.query_ids, self.seeds)
