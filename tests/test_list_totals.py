"""Totals over whole lists, which the neighbour models count with."""

from __future__ import annotations

from collections import defaultdict

from cadenza.functions.pairs import list_totals
from cadenza.operators.playlist_knn import playlist_knn_scores
from cadenza.operators.prepare import coded_playlists


def test_totals_of_a_key_that_spans_batches(spark):
    lists = [(key, [n % 7, 7 + n % 5], n) for key in ("a", "b") for n in range(50)] + [("b", [3, 8], None), ("c", [], 1)]
    expected = defaultdict(lambda: [0, 0])
    for key, items, weight in lists:
        for item in items:
            if weight is not None and (key, item) not in {("b", 3), ("b", 8)}:
                expected[key, item][0] += weight
                expected[key, item][1] += 1
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    try:
        frame = spark.createDataFrame(lists, "key string, items array<int>, weight long")
        found = {(r["key"], r["item"]): [r["total"], r["count"]] for r in list_totals(frame, ["key"], 8).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {pair: sums for pair, sums in expected.items() if sums[1] >= 8}


def test_lists_are_shuffled_whole(spark):
    cells = spark.createDataFrame([(p, f"t{t}") for p in range(3) for t in range(p, p + 4)], "playlist_id long, track_uri string")
    neighbors = spark.createDataFrame([(1, 0, 0.5), (1, 2, 0.25)], "qid long, playlist_id long, sim double")
    seeds = spark.createDataFrame([(1, "t3"), (1, "unknown")], "qid long, track_uri string")
    coded = coded_playlists(cells)
    assert {r["playlist_id"]: len(r["items"]) for r in coded.lists.collect()} == {0: 4, 1: 4, 2: 4}
    best = playlist_knn_scores(neighbors, cells, seeds, 2, coded).collect()
    assert {(r["track_uri"], r["score_fp"], r["n_neighbors"]) for r in best} == {("t2", 750_000_000, 2), ("t0", 500_000_000, 1)}
