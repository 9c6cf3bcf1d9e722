"""Jobs without reference SQL, checked against plain-Python loops."""

from __future__ import annotations

import pytest

from cadenza.plans import jobs
from tests import brute
from tests.helpers import assert_same_rows

DIRS = ["small", "odd"]


@pytest.fixture(params=DIRS)
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_parse_submission_lines(spark, data_dir):
    got = jobs.parse_submission_lines_job(spark, data_dir)
    assert got.columns == ["team", "line_no", "qid", "rank", "track_uri"]
    assert_same_rows([tuple(r) for r in got.collect()], brute.parse_rows(data_dir))


def test_validate_submission_files(spark, data_dir):
    got = {tuple(r) for r in jobs.validate_submission_files_job(spark, data_dir).collect()}
    assert got == brute.validate(data_dir)


def test_evaluate_submission_files(spark, data_dir):
    got = jobs.evaluate_submission_files_job(spark, data_dir).collect()
    expected = brute.evaluate(data_dir)
    assert {r["team"] for r in got} == set(expected)
    for r in got:
        assert (r["r_precision"], r["ndcg"], r["clicks"]) == pytest.approx(expected[r["team"]], abs=1e-9)
    order = sorted(expected, key=lambda t: (-expected[t][0], -expected[t][1], t))
    assert [r["team"] for r in sorted(got, key=lambda r: r["place"])] == order


def test_upsert_playlists(spark, data_dir):
    got = jobs.upsert_playlists_job(spark, data_dir).collect()
    expected = brute.upsert(data_dir)
    assert len(got) == len(expected)
    for r in got:
        modified_at, start, n_versions = expected[r["playlist_id"]]
        assert (r["modified_at"], brute.slice_start(r["slice"]), r["n_versions"]) == (modified_at, start, n_versions)


def test_ingest_training_slices(spark, data_dir):
    got = jobs.ingest_training_slices_job(spark, data_dir)
    assert got.columns == [
        "playlist_id", "slice", "name", "description", "collaborative", "modified_date",
        "num_followers", "num_edits", "n_entries", "n_distinct_tracks",
    ]
    assert_same_rows([tuple(r) for r in got.collect()], brute.ingest(data_dir))


def test_check_playlists(spark, data_dir):
    got = jobs.check_playlists_job(spark, data_dir)
    assert got.columns == ["slice", "playlist_id", "rule"]
    assert_same_rows([tuple(r) for r in got.collect()], brute.check(data_dir))
