"""Every job with a reference SQL statement matches DuckDB on the same tables.

The statements live beside the code they describe; DuckDB runs them over
the Parquet tables directly, so they are an independent statement of each
result.  The smallest scale and the table copy with nulls, repeated rows
and repeated keys are both checked.
"""

from __future__ import annotations

import pytest

from cadenza.operators import evaluation as ev
from cadenza.operators import playlist_knn as pk
from cadenza.operators import prepare as prep
from cadenza.operators import profile as pf
from cadenza.operators import ranking as rk
from cadenza.operators import track_knn as tk
from cadenza.plans import jobs, runs
from tests.conftest import duck_for
from tests.helpers import assert_same_rows

CASES = [
    ("interactions", jobs.interactions_job, prep.INTERACTIONS_SQL),
    ("id_index", jobs.id_index_job, prep.ID_INDEX_SQL),
    ("seed_sets", jobs.seed_sets_job, prep.SEED_SETS_SQL),
    ("known_seeds", jobs.known_seeds_job, prep.KNOWN_SEEDS_SQL),
    ("unique_seed_tracks", jobs.unique_seed_tracks_job, prep.UNIQUE_SEED_TRACKS_SQL),
    ("matrix_summary", jobs.matrix_summary_job, prep.MATRIX_SUMMARY_SQL),
    ("track_frequency", jobs.track_frequency_job, prep.TRACK_FREQUENCY_SQL),
    ("popularity_ranking", jobs.popularity_ranking_job, prep.POPULARITY_RANKING_SQL),
    ("playlist_norms", jobs.playlist_norms_job, prep.PLAYLIST_NORMS_SQL),
    ("idf_weights", jobs.idf_weights_job, prep.IDF_WEIGHTS_SQL),
    ("recommend_popular", jobs.recommend_popular_job, rk.RECOMMEND_POPULAR_SQL),
    ("validate_recommendations", jobs.validate_recommendations_job, rk.VALIDATE_POPULAR_SQL),
    ("gold_holdout", jobs.gold_holdout_job, ev.GOLD_HOLDOUT_SQL),
    ("prepare_challenge_tables", jobs.prepare_challenge_tables_job, ev.PREPARE_CHALLENGE_TABLES_SQL),
    ("r_precision", jobs.r_precision_job, ev.R_PRECISION_SQL),
    ("ndcg_at_k", jobs.ndcg_at_k_job, ev.NDCG_AT_K_SQL),
    ("clicks", jobs.clicks_job, ev.CLICKS_SQL),
    ("evaluate", jobs.evaluate_job, ev.EVALUATE_SQL),
    ("seed_coverage", jobs.seed_coverage_job, ev.SEED_COVERAGE_SQL),
    ("playlist_overlap", jobs.playlist_overlap_job, pk.PLAYLIST_OVERLAP_SQL),
    ("playlist_cosine", jobs.playlist_cosine_job, pk.PLAYLIST_COSINE_SQL),
    ("playlist_neighbors", jobs.playlist_neighbors_job, pk.PLAYLIST_NEIGHBORS_SQL),
    ("playlist_knn_scores", jobs.playlist_knn_scores_job, pk.PLAYLIST_KNN_SCORES_SQL),
    ("recommend_playlist_knn", jobs.recommend_playlist_knn_job, pk.RECOMMEND_PLAYLIST_KNN_SQL),
    ("playlist_similarity_matrix", jobs.playlist_similarity_matrix_job, pk.PLAYLIST_SIMILARITY_MATRIX_SQL),
    ("duplicate_playlists", jobs.duplicate_playlists_job, pk.DUPLICATE_PLAYLISTS_SQL),
    ("sample_track_playlists", jobs.sample_track_playlists_job, tk.SAMPLE_TRACK_PLAYLISTS_SQL),
    ("track_cooccurrence", jobs.track_cooccurrence_job, tk.TRACK_COOCCURRENCE_SQL),
    ("track_cosine", jobs.track_cosine_job, tk.TRACK_COSINE_SQL),
    ("track_neighbors", jobs.track_neighbors_job, tk.TRACK_NEIGHBORS_SQL),
    ("track_knn_scores", jobs.track_knn_scores_job, tk.TRACK_KNN_SCORES_SQL),
    ("recommend_track_knn", jobs.recommend_track_knn_job, tk.RECOMMEND_TRACK_KNN_SQL),
    ("track_similarity_matrix", jobs.track_similarity_matrix_job, tk.TRACK_SIMILARITY_MATRIX_SQL),
    ("dataset_summary", jobs.dataset_summary_job, pf.DATASET_SUMMARY_SQL),
    ("top_titles", jobs.top_titles_job, pf.TOP_TITLES_SQL),
    ("top_tracks", jobs.top_tracks_job, pf.TOP_TRACKS_SQL),
    ("top_artists", jobs.top_artists_job, pf.TOP_ARTISTS_SQL),
    ("edits_histogram", jobs.edits_histogram_job, pf.EDITS_HISTOGRAM_SQL),
    ("modified_histogram", jobs.modified_histogram_job, pf.MODIFIED_HISTOGRAM_SQL),
    ("length_histogram", jobs.length_histogram_job, pf.LENGTH_HISTOGRAM_SQL),
    ("followers_histogram", jobs.followers_histogram_job, pf.FOLLOWERS_HISTOGRAM_SQL),
    ("top_descriptions", jobs.top_descriptions_job, pf.TOP_DESCRIPTIONS_SQL),
    ("slice_audit", jobs.slice_audit_job, pf.SLICE_AUDIT_SQL),
    ("popularity_baseline_run", jobs.popularity_baseline_run_job, runs.POPULARITY_BASELINE_RUN_SQL),
    ("playlist_knn_run", jobs.playlist_knn_run_job, runs.PLAYLIST_KNN_RUN_SQL),
    ("track_knn_run", jobs.track_knn_run_job, runs.TRACK_KNN_RUN_SQL),
    ("compare_models_run", jobs.compare_models_run_job, runs.COMPARE_MODELS_RUN_SQL),
    ("compare_models", jobs.compare_models_job, runs.COMPARE_MODELS_SQL),
    ("metrics_by_category", jobs.metrics_by_category_job, runs.METRICS_BY_CATEGORY_SQL),
    ("per_query_metrics", jobs.per_query_metrics_job, runs.PER_QUERY_METRICS_SQL),
    ("tune_playlist_neighbors", jobs.tune_playlist_neighbors_job, runs.TUNE_PLAYLIST_NEIGHBORS_SQL),
    ("tune_track_neighbors", jobs.tune_track_neighbors_job, runs.TUNE_TRACK_NEIGHBORS_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, odd_dir, which, name, job, sql):
    data_dir = small_dir if which == "small" else odd_dir
    df = job(spark, data_dir)
    rel = duck_for(data_dir).sql(sql)
    assert df.columns == rel.columns
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall())
