"""Results ignore partitioning and repeated input rows, and keep the list rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.config import RecommendParams
from cadenza.operators import evaluation as ev
from cadenza.operators import ranking as rk
from cadenza.plans import runs
from cadenza.plans.inputs import ModelInputs
from cadenza.sources import tables

REC = RecommendParams(k=50, pool=200)


def model_lists(inputs):
    neighbors = runs.fit_neighbors(inputs, persist=False)
    return {
        "popularity": runs.popularity_lists(inputs, REC),
        "playlist_knn": runs.playlist_knn_lists(inputs, rec=REC),
        "track_knn": runs.track_knn_lists(inputs, neighbors, rec=REC),
    }


def as_rows(df):
    return sorted((r["qid"], r["rank"], r["track_uri"], r["score"]) for r in df.collect())


@pytest.fixture(scope="module")
def baseline_lists(spark, small_dir):
    return {m: as_rows(df) for m, df in model_lists(ModelInputs.from_folder(spark, small_dir)).items()}


def test_lists_do_not_depend_on_partitioning(spark, small_dir, baseline_lists):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        playlists = tables.playlists(spark, small_dir).repartition(5)
        challenge = tables.challenge(spark, small_dir).repartition(2)
        inputs = ModelInputs(spark, playlists, challenge, tables.holdout(spark, small_dir))
        assert {m: as_rows(df) for m, df in model_lists(inputs).items()} == baseline_lists
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_repeated_rows_and_tracks_change_nothing(spark, small_dir, baseline_lists):
    playlists = tables.playlists(spark, small_dir)
    doubled_tracks = playlists.withColumn("tracks", F.concat("tracks", "tracks"))
    challenge = tables.challenge(spark, small_dir)
    inputs = ModelInputs(
        spark, doubled_tracks.unionByName(playlists), challenge.unionByName(challenge), tables.holdout(spark, small_dir)
    )
    assert {m: as_rows(df) for m, df in model_lists(inputs).items()} == baseline_lists


def test_lists_keep_the_rules_and_metrics_stay_in_range(spark, small_dir):
    inputs = ModelInputs.from_folder(spark, small_dir)
    for lists in model_lists(inputs).values():
        assert rk.validate_recommendations(lists, inputs.query_seeds, REC.k).count() == 0
        pq = ev.per_query_metrics(lists, inputs.gold, inputs.query_ids)
        bad = pq.where(
            (F.col("r_precision") < 0) | (F.col("r_precision") > 1) | (F.col("ndcg") < 0) | (F.col("ndcg") > 1 + 1e-12)
        )
        assert bad.count() == 0
        assert pq.count() == inputs.query_ids.count()


def test_full_track_similarity_is_symmetric(spark, small_dir):
    from cadenza.operators import track_knn as tk

    inputs = ModelInputs.from_folder(spark, small_dir)
    sims = tk.track_similarity_matrix(inputs.cells, inputs.frequency, block_size=7)
    mirror = sims.select(
        F.col("neighbor_uri").alias("track_uri"), F.col("track_uri").alias("neighbor_uri"), "cooc", "sim"
    )
    assert sims.exceptAll(mirror).count() == 0
    assert sims.where(F.col("track_uri") == F.col("neighbor_uri")).count() == 0


def test_blocked_pairs_match_unblocked(spark, small_dir):
    from cadenza.operators import playlist_knn as pk

    inputs = ModelInputs.from_folder(spark, small_dir)
    blocked = pk.playlist_pairs(inputs.cells, block_size=5)
    plain = pk.playlist_pairs(inputs.cells, block_size=1_000_000)
    assert blocked.exceptAll(plain).count() == 0 and plain.exceptAll(blocked).count() == 0


def test_split_top_k_equals_plain_top_k(spark, small_dir):
    from cadenza.functions.ranking import topk, topk_split

    inputs = ModelInputs.from_folder(spark, small_dir)
    rows = inputs.cells.join(inputs.frequency, "track_uri").withColumn("_h", F.md5(F.col("playlist_id").cast("string")))
    order = [F.col("_h").asc(), F.col("playlist_id").asc()]
    plain = topk(rows, ["track_uri"], order, 3, rank_col="r")
    split = topk_split(rows, ["track_uri"], order, 3, F.greatest(F.col("df") / F.lit(2), F.lit(1)), F.col("playlist_id"), "r")
    cols = ["track_uri", "playlist_id", "r"]
    assert sorted(tuple(x) for x in split.select(cols).collect()) == sorted(tuple(x) for x in plain.select(cols).collect())


def test_popularity_reads_only_the_reachable_pool(spark, small_dir):
    from cadenza.operators import prepare as prep

    inputs = ModelInputs.from_folder(spark, small_dir)
    full = prep.popularity_ranking(inputs.frequency, None)
    from_full = as_rows(rk.recommend_popular(inputs.query_seeds, full, 5).withColumn("score", F.lit(None)))
    from_pool = as_rows(rk.recommend_popular(inputs.query_seeds, inputs.pool(10_000), 5).withColumn("score", F.lit(None)))
    assert from_full == from_pool
    most_seeds = inputs.query_seeds.agg(F.max(F.size("seeds"))).first()[0]
    assert prep.pool_prefix(full, inputs.query_seeds, 5).count() == 5 + most_seeds
