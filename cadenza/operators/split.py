"""Splitting a playlist collection into training playlists, queries and their held-out tracks.

Playlists and seeds are chosen by the order of hashes, so the same collection
gives the same split on any number of partitions, and a playlist is held out
whole: none of its tracks stays in training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import resolved_id
from cadenza.functions.ranking import dense_index, topk
from cadenza.operators.prepare import interactions, training_size
from cadenza.sources.workspace import write_table


@dataclass(frozen=True)
class SplitParams:
    """One playlist in ``one_in`` is held out, if it has ``min_tracks``; queries take the seed counts in turn."""

    one_in: int = 100
    min_tracks: int = 5
    seed_counts: tuple[int, ...] = (0, 1, 5, 10, 25, 100)
    seed: int = 0


def _hashed(params: SplitParams, *columns: str):
    return F.md5(F.concat_ws(":", F.lit(str(params.seed)), *(F.col(name).cast("string") for name in columns)))


@dataclass(frozen=True)
class ChallengeSplit:
    """``cells(playlist_id, track_uri, role)`` with every cell once, and ``queries(playlist_id, n_tracks, n_seeds)``."""

    playlists: DataFrame
    cells: DataFrame
    queries: DataFrame

    def write(self, folder: str) -> None:
        """Write ``playlists``, ``challenge_playlists`` and ``holdout_playlists`` tables, ready for ``ModelInputs``.

        Training records keep all of their columns.  A query has one record in
        the challenge table, with an empty ``tracks`` if it has no seeds.
        """
        held = self.queries.select("playlist_id")
        records = self.playlists.withColumn("_id", resolved_id()).where("_id IS NOT NULL")
        training = records.join(held.toDF("_id"), "_id", "left_anti").select(*self.playlists.columns)
        training.write.parquet(f"{folder}/playlists.parquet")
        names = records.join(held.toDF("_id"), "_id", "left_semi").groupBy(F.col("_id").alias("playlist_id")).agg(F.min("name").alias("name"))
        tracks = self.cells.where("role != 'train'").groupBy("playlist_id").agg(
            F.array_sort(F.collect_list(F.when(F.col("role") == "seed", F.struct("track_uri")))).alias("seeds"),
            F.array_sort(F.collect_list(F.struct("track_uri"))).alias("tracks"),
        )
        queries = self.queries.join(names, "playlist_id").join(tracks, "playlist_id")
        queries = write_table(queries.withColumnRenamed("playlist_id", "pid").withColumn("num_tracks", F.col("n_tracks").cast("int")), "queries")
        seeds = F.col("n_seeds").cast("int")
        queries.select(
            "pid", "name", "num_tracks", seeds.alias("num_samples"), (F.col("num_tracks") - seeds).alias("num_holdouts"), F.col("seeds").alias("tracks")
        ).write.parquet(f"{folder}/challenge_playlists.parquet")
        queries.select("pid", "name", "num_tracks", "tracks").write.parquet(f"{folder}/holdout_playlists.parquet")


def split_challenge_set(playlists: DataFrame, params: SplitParams = SplitParams()) -> ChallengeSplit:
    """Hold out the playlists with the smallest hashes, and choose each one's seeds in the same way.

    A query has at most half of its tracks as seeds.  Records without an id are
    skipped, and those that share one are a single playlist.
    """
    cells = write_table(interactions(playlists), "interactions")
    lengths = cells.groupBy("playlist_id").agg(F.count("*").alias("n_tracks")).where(F.col("n_tracks") >= params.min_tracks)
    ordered = dense_index(lengths.withColumn("hash", _hashed(params, "playlist_id")), [F.col("hash"), F.col("playlist_id")])
    n_held = F.ceil(training_size(playlists).scalar() / F.lit(params.one_in))
    counts = F.array(*map(F.lit, params.seed_counts))
    wanted = F.get(counts, (F.col("idx") % len(params.seed_counts)).cast("int"))
    queries = ordered.where(F.col("idx") < n_held).select(
        "playlist_id", "n_tracks", F.least(wanted, F.floor(F.col("n_tracks") / 2)).alias("n_seeds")
    )
    queries = write_table(queries, "held-out-playlists")

    held = cells.join(queries, "playlist_id").withColumn("hash", _hashed(params, "playlist_id", "track_uri"))
    first = topk(held, ["playlist_id"], [F.col("hash"), F.col("track_uri")], max(params.seed_counts))
    seeds = first.where("rank <= n_seeds").select("playlist_id", "track_uri", F.lit("seed").alias("role"))
    others = cells.join(queries.select("playlist_id", F.lit("gold").alias("held")), "playlist_id", "left")
    roles = others.join(seeds, ["playlist_id", "track_uri"], "left").select(
        "playlist_id", "track_uri", F.coalesce("role", "held", F.lit("train")).alias("role")
    )
    return ChallengeSplit(playlists, write_table(roles, "split-cells"), queries)
