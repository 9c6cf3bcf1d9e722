"""Physical plans stay in the JVM, never pair every row with every row,
and cut per-key top-k lists on the map side."""

from __future__ import annotations

import pytest

from cadenza.plans import jobs
from cadenza.plans.inputs import ModelInputs
from cadenza.operators import playlist_knn as pk
from cadenza.operators import track_knn as tk
from tests.test_oracle import CASES

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")

EXTRA = [
    ("parse_submission_lines", jobs.parse_submission_lines_job),
    ("validate_submission_files", jobs.validate_submission_files_job),
    ("evaluate_submission_files", jobs.evaluate_submission_files_job),
    ("dataset_statistics_report", jobs.dataset_statistics_report_job),
    ("check_playlists", jobs.check_playlists_job),
    ("rank_candidates", jobs.rank_candidates_job),
    ("popularity_backfill", jobs.popularity_backfill_job),
    ("approx_track_similarity", jobs.approx_track_similarity_job),
    ("approx_top_tracks", jobs.approx_top_tracks_job),
    ("approx_dataset_summary", jobs.approx_dataset_summary_job),
]
LIGHT = [(n, j) for n, j, _ in CASES if not n.startswith(("tune_", "compare_", "metrics_by"))] + EXTRA


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", LIGHT, ids=[n for n, _ in LIGHT])
def test_no_python_or_all_pairs_operators(spark, small_dir, name, job):
    text = plan_text(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_top_k_is_cut_on_the_map_side(spark, small_dir):
    inputs = ModelInputs.from_folder(spark, small_dir)
    neighbors = pk.playlist_neighbors(pk.playlist_cosine(inputs.known, inputs.cells, inputs.norms, 50_000), 1_000)
    assert "WindowGroupLimit" in plan_text(neighbors)
    sample = tk.sample_track_playlists(inputs.seed_tracks, inputs.cells, cap=2_000)
    assert "WindowGroupLimit" in plan_text(sample)
    assert int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")) >= 2_000


def test_nested_scan_reads_only_the_track_uri(spark, small_dir):
    text = plan_text(jobs.track_frequency_job(spark, small_dir))
    assert "tracks:array<struct<track_uri:string>>" in text


def test_duplicate_playlists_read_cells_that_were_written_once(spark, small_dir):
    files = jobs.duplicate_playlists_job(spark, small_dir).inputFiles()
    assert files and all("/interactions-" in name for name in files)
