"""Edge cases of the metrics, the list checks, the sink and the JSON reader."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cadenza.config import EvalParams
from cadenza.operators import evaluation as ev
from cadenza.operators import ranking as rk


def metrics_for(spark, ranked, gold, params=EvalParams()):
    recs = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(ranked)], "qid long, rank int, track_uri string")
    gold_df = spark.createDataFrame([(1, t) for t in gold], "qid long, track_uri string")
    qids = spark.createDataFrame([(1,)], "qid long")
    return ev.per_query_metrics(recs, gold_df, qids, params).first()


def test_r_precision_and_ndcg_of_short_list(spark):
    row = metrics_for(spark, ["a"], ["a", "b", "c"])
    assert row["r_precision"] == pytest.approx(1 / 3)
    assert row["ndcg"] == pytest.approx(1.0)
    assert row["clicks"] == 0


@pytest.mark.parametrize("first_hit,clicks", [(10, 0), (11, 1), (500, 49), (None, 51)])
def test_clicks(spark, first_hit, clicks):
    ranked = [f"x{i}" for i in range(1, 501)]
    if first_hit is not None:
        ranked[first_hit - 1] = "g"
    assert metrics_for(spark, ranked, ["g"])["clicks"] == clicks


def test_no_queries_gives_zero_means(spark):
    empty_recs = spark.createDataFrame([], "qid long, rank int, track_uri string")
    empty_gold = spark.createDataFrame([], "qid long, track_uri string")
    empty_q = spark.createDataFrame([], "qid long")
    row = ev.evaluate(empty_recs, empty_gold, empty_q).first()
    assert (row["r_precision"], row["ndcg"], row["clicks"]) == (0.0, 0.0, 0.0)


def test_equal_r_precision_goes_to_track_model(spark):
    rows = spark.createDataFrame(
        [("playlist_knn", 0.5, 0.9, 1.0), ("track_knn", 0.5, 0.1, 9.0), ("popularity", 0.5, 0.5, 5.0)],
        "model string, r_precision double, ndcg double, clicks double",
    )
    assert {r["winner"] for r in ev.compare_models(rows).collect()} == {"track_knn"}
    p = rows.where(F.col("model") == "playlist_knn").drop("model")
    t = rows.where(F.col("model") == "track_knn").drop("model")
    out = {r["model"]: r for r in ev.compare_two_models(p, t).collect()}
    assert out["delta"]["ndcg"] == pytest.approx(0.8)
    assert out["delta"]["winner"] == "track_knn"


def test_every_violation_kind_is_reported(spark):
    recs = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 2, "c"), (2, 3, "d"), (3, 1, "s"), (3, 2, "e"), (3, 3, "f")],
        "qid long, rank int, track_uri string",
    )
    seeds = spark.createDataFrame([(1, []), (2, []), (3, ["s"]), (4, [])], "qid long, seeds array<string>")
    got = {(r["qid"], r["rule"]) for r in rk.validate_recommendations(recs, seeds, k=3).collect()}
    assert got == {(1, "short"), (2, "duplicate"), (3, "seed"), (4, "short")}
    with pytest.raises(ValueError):
        rk.assert_valid(rk.validate_recommendations(recs, seeds, k=3))


def _joined_parts(folder: str, suffix: str = "") -> bytes:
    parts = sorted(p for p in Path(folder).iterdir() if p.name.startswith("part-"))
    data = b"".join(p.read_bytes() for p in parts)
    return gzip.decompress(data) if suffix == "gz" else data


def _doc(key: str, ids, uris=("tune:track:a",)):
    return {
        "info": {"slice": "s", "version": "v1", "description": None, "license": "l", "generated_on": "g"},
        "playlists": [
            {key: i, "name": f"n{i}", "collaborative": "false", "tracks": [{"pos": p, "track_uri": u} for p, u in enumerate(uris)]}
            for i in ids
        ],
    }
