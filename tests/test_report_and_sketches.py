"""The statistics report equals its parts; the approximate queries keep
their error bounds against the exact ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cadenza.operators import prepare as prep
from cadenza.operators import profile as pf
from cadenza.operators import track_knn as tk
from cadenza.plans import jobs
from cadenza.plans.inputs import ModelInputs
from cadenza.sources import tables


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_report_is_the_summary_and_the_rankings(spark, data_dir):
    playlists = tables.playlists(spark, data_dir)
    report = {(r["section"], r["label"]): (r["rank"], r["count"]) for r in pf.dataset_statistics_report(playlists).collect()}
    summary = pf.dataset_summary(playlists).first()
    for label, col in [
        ("playlists", "n_playlists"), ("entries", "n_entries"), ("unique_tracks", "n_tracks"),
        ("unique_albums", "n_albums"), ("unique_artists", "n_artists"), ("unique_titles", "n_titles"),
        ("unique_normalized_titles", "n_normalized_titles"), ("with_description", "n_with_description"),
    ]:
        assert report[("summary", label)] == (None, summary[col])
    sections = {
        "titles": pf.top_titles(playlists), "tracks": pf.top_tracks(playlists), "artists": pf.top_artists(playlists),
        "edits": pf.edits_histogram(playlists), "lengths": pf.length_histogram(playlists),
        "followers": pf.followers_histogram(playlists), "descriptions": pf.top_descriptions(playlists),
    }
    for section, frame in sections.items():
        for r in frame.collect():
            label = str(r[1])
            assert report[(section, label)] == (r["rank"], r["count"])
    dates = pf.modified_histogram(playlists).collect()
    for r in dates:
        assert report[("modified", r[1].isoformat())] == (r["rank"], r["count"])
    assert len(report) == 8 + sum(f.count() for f in sections.values()) + len(dates)


def test_approx_summary_within_two_percent(spark, data_dir):
    exact = jobs.dataset_summary_job(spark, data_dir).first()
    approx = jobs.approx_dataset_summary_job(spark, data_dir).first()
    assert (approx["n_playlists"], approx["n_entries"]) == (exact["n_playlists"], exact["n_entries"])
    for c in ("n_tracks", "n_albums", "n_artists", "n_normalized_titles"):
        assert abs(approx[c] - exact[c]) <= 0.02 * exact[c]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_top_tracks_bounds(spark, scale):
    from tests.conftest import data_root

    data_dir = str(data_root() / scale)
    inputs = ModelInputs.from_folder(spark, data_dir)
    n = inputs.playlists.where(F.coalesce("pid", "playlist_id").isNotNull()).select(
        F.coalesce("pid", "playlist_id")
    ).distinct().count()
    true_df = {r["track_uri"]: r["df"] for r in inputs.frequency.collect()}
    got = {r["track_uri"]: r["df_est"] for r in jobs.approx_top_tracks_job(spark, data_dir).collect()}
    for t, est in got.items():
        assert abs(est - true_df[t]) <= 0.001 * n
        assert true_df[t] >= 0.005 * n
    # Every track in 1% of the playlists is there, however many there are.
    assert {t for t, d in true_df.items() if d >= 0.01 * n} <= set(got)
    # These tables are smaller than the sample, so the mark for candidates is exact.
    assert set(got) == {t for t, d in true_df.items() if d >= 0.007 * n}


def test_sketched_neighbours_are_exact_when_every_track_fits(spark, small_dir):
    inputs = ModelInputs.from_folder(spark, small_dir)
    assert inputs.frequency.agg(F.max("df")).first()[0] <= 256
    approx = tk.approx_track_neighbors(inputs.cells, inputs.frequency, sketch_size=256, top_k=5)
    exact = tk.track_similarity_matrix(inputs.cells, inputs.frequency, min_cooccurrence=1, min_similarity=0.01)
    exact_sim = {(r["track_uri"], r["neighbor_uri"]): r["sim"] for r in exact.collect()}
    rows = approx.collect()
    assert rows
    for r in rows:
        assert r["sim"] == pytest.approx(exact_sim[(r["track_uri"], r["neighbor_uri"])], abs=1e-9)


def test_small_sketches_find_the_neighbours_of_frequent_tracks(spark):
    """Tracks in 600 playlists, sketched with 128: the best ten stay, and no cosine exceeds 1."""
    draw = random.Random(4)
    rows = []
    for playlist in range(600):
        rows.append((playlist, "hot"))
        rows += [(playlist, f"friend{i}") for i in range(10) if draw.random() < 0.9 - 0.03 * i]
        rows += [(playlist, f"rare{draw.randrange(2000)}") for _ in range(5)]
    cells = spark.createDataFrame(sorted(set(rows)), "playlist_id long, track_uri string")
    found = tk.approx_track_neighbors(cells, prep.track_frequency(cells), sketch_size=128).collect()
    best = {row["neighbor_uri"] for row in found if row["track_uri"] == "hot" and row["nb_rank"] <= 10}
    assert best == {f"friend{i}" for i in range(10)}
    assert max(row["sim"] for row in found) <= 1 + 1e-9


def test_tracks_larger_than_their_sketch_keep_their_neighbours(spark):
    """Four tastes with 15 tracks each, all in about twice as many playlists as a sketch holds."""
    draw, rows = random.Random(8), set()
    for playlist in range(800):
        taste = draw.randrange(4)
        rows |= {(playlist, f"hot{i}") for i in range(60) if draw.random() < (0.5 if i % 4 == taste else 0.05)}
        rows |= {(playlist, f"rare{draw.randrange(500)}") for _ in range(3)}
    cells = spark.createDataFrame(sorted(rows), "playlist_id long, track_uri string")
    frequency = prep.track_frequency(cells)
    rows = tk.approx_track_neighbors(cells, frequency, sketch_size=64, top_k=10, spare=2).collect()
    matrix = tk.track_similarity_matrix(cells, frequency, min_cooccurrence=1)
    exact = tk.track_neighbors(matrix.join(frequency.toDF("neighbor_uri", "df_j"), "neighbor_uri"), 10).collect()
    found, best = ({(r["track_uri"], r["neighbor_uri"]): (r["cooc"], r["sim"]) for r in side} for side in (rows, exact))
    kept = [pair in found for pair in best if pair[0].startswith("hot")]
    assert len(kept) == 600 and sum(kept) >= 0.9 * len(kept)
    assert all(found[pair] == pytest.approx(best[pair]) for pair in best if pair in found)
    assert {pair for pair in best if pair[0].startswith("rare")} <= set(found)


def test_records_that_differ_only_in_which_value_is_null_stay_apart(spark):
    schema = "pid long, playlist_id long, name string, description string, tracks array<struct<a: string, b: string>>"
    rows = [
        (7, None, "x", None, [("u", None)]),
        (None, 7, "x", None, [("u", None)]),
        (7, None, None, "x", [("u", None)]),
        (7, None, "x", None, [(None, "u")]),
        (7, None, "x", None, [("u", None)]),
    ]
    keyed = pf.with_record_key(spark.createDataFrame(rows, schema))
    assert keyed.select("_rec").distinct().count() == 4
