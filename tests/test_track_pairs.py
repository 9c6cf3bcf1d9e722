"""Tracks compared by the playlists that hold them."""

from __future__ import annotations

import random

import pytest

from cadenza.operators import prepare as prep
from cadenza.operators import track_knn as tk


@pytest.fixture(scope="module")
def cells(spark):
    draw = random.Random(3)
    rows = [(10**12 + p, f"t{t:02}") for p in range(60) for t in draw.sample(range(25), draw.randint(1, 9))]
    return spark.createDataFrame(rows, "playlist_id long, track_uri string").localCheckpoint()


def _above_the_comparison(frame) -> str:
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return plan[: plan.index("MapInArrow")]


def test_cooccurring_pairs_are_not_shuffled(cells):
    frequency = prep.track_frequency(cells)
    sample = tk.sample_track_playlists(frequency, cells, cap=5)
    pairs = tk.track_cosine(tk.track_cooccurrence(sample, cells), frequency)
    assert "Exchange" not in _above_the_comparison(pairs) and "Join" not in _above_the_comparison(pairs)


def test_the_best_neighbours_are_never_left_out(cells):
    """A sampled track may be no close neighbour of its own, and must not take the place of another."""
    coded = prep.coded_playlists(cells)
    sample = tk.sample_track_playlists(coded.codes, cells, cap=5)
    every = [tuple(r) for r in tk.coded_cooccurrence(sample, coded, 1).collect()]
    found = {tuple(r) for r in tk.coded_cooccurrence(sample, coded, 1, best=3).collect()}
    assert found < set(every)
    for tid in {r[0] for r in every}:
        ranked = sorted((r for r in every if r[0] == tid), key=lambda r: (-r[4] * r[4] / r[3], r[2]))
        assert set(ranked[:3]) <= found


def test_similarity_matrix_shuffles_no_pairs(cells):
    matrix = tk.track_similarity_matrix(cells, prep.track_frequency(cells), min_cooccurrence=1)
    assert "Exchange" not in _above_the_comparison(matrix)
    held = {}
    for playlist, track in cells.collect():
        held.setdefault(track, set()).add(playlist)
    expected = {(a, b, len(held[a] & held[b])) for a in held for b in held if a != b and held[a] & held[b]}
    assert {(r["track_uri"], r["neighbor_uri"], r["cooc"]) for r in matrix.collect()} == expected
