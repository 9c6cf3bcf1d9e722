"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a frame.

``data_dir`` holds the Parquet tables described in ``cadenza.sources.tables``.
Every job reads whole tables and uses the default parameters of
``cadenza.config``; the functions it calls take explicit parameters for
other settings.  Jobs that must persist or write something put it in a new
folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.config import EvalParams, PlaylistKnnParams, RecommendParams, TrackKnnParams
from cadenza.operators import evaluation as ev
from cadenza.operators import cold_start, ingest
from cadenza.operators import playlist_knn as pk
from cadenza.operators import prepare as prep
from cadenza.operators import profile as pf
from cadenza.operators import ranking as rk
from cadenza.operators import track_knn as tk
from cadenza.operators.catalog import music_catalog
from cadenza.operators.split import split_challenge_set
from cadenza.plans import runs
from cadenza.plans.inputs import ModelInputs, persist_table
from cadenza.sources import submission_files as sf
from cadenza.sources import tables
from cadenza.sources.workspace import save_table, work_path

# Identity written into the header of submission files produced by the jobs.
DEFAULT_TEAM = "example team"
DEFAULT_EMAIL = "team@example.invalid"


def _inputs(spark: SparkSession, data_dir: str, persist: bool = False) -> ModelInputs:
    return ModelInputs.from_folder(spark, data_dir, persist=persist)


def _target(gzip_copy: bool = False) -> runs.SubmissionTarget:
    return runs.SubmissionTarget(team=DEFAULT_TEAM, email=DEFAULT_EMAIL, gzip_copy=gzip_copy)


# ------------------------------------------------------------ ingestion --


def ingest_training_slices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean playlist table (and quarantine) written below the checkpoint folder."""
    out = work_path(spark, "playlist-table")
    result = ingest.ingest_training_slices(tables.playlists(spark, data_dir), out + "/clean", out + "/quarantine")
    return result.clean


def upsert_playlists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per playlist id after merging every slice."""
    store = ingest.PlaylistVersions(work_path(spark, "playlist-versions"))
    store.merge(tables.playlists(spark, data_dir))
    return store.current()


def slice_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.slice_audit(tables.playlists(spark, data_dir), tables.slice_info(spark, data_dir))


# ----------------------------------------------------------------- runs --


def popularity_baseline_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.popularity_baseline_run(_inputs(spark, data_dir, True), _target(gzip_copy=True))


def playlist_knn_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.playlist_knn_run(_inputs(spark, data_dir, True), _target())


def track_knn_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.track_knn_run(_inputs(spark, data_dir, True), _target())


def compare_models_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.compare_models_run(_inputs(spark, data_dir, True), _target())


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.compare_models(_inputs(spark, data_dir, True))


def metrics_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.metrics_by_category(_inputs(spark, data_dir, True))


def tune_playlist_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.tune_playlist_neighbors(_inputs(spark, data_dir, True))


def tune_track_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.tune_track_neighbors(_inputs(spark, data_dir, True))


def factor_model_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists from latent factors; the model and its metrics stay below the checkpoint folder."""
    return runs.factor_model_run(_inputs(spark, data_dir, True), work_path(spark, "factor-model")).lists


def split_challenge_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell with its role in a new split, which is also written as tables for models."""
    split = split_challenge_set(tables.playlists(spark, data_dir))
    split.write(work_path(spark, "challenge-split"))
    return split.cells


# ----------------------------------------------------------- submissions --


def parse_submission_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked rows, written below the checkpoint folder with the lines that could not be parsed."""
    parsed = sf.parse_submission_lines(tables.submission_lines(spark, data_dir))
    return sf.write_parsed(parsed, work_path(spark, "parsed-submissions"))


def validate_submission_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    challenge = tables.challenge(spark, data_dir)
    return sf.validate_submission_files(
        tables.submission_lines(spark, data_dir), prep.queries(challenge), prep.seed_rows(challenge)
    )


def evaluate_submission_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return team_scores(tables.submission_lines(spark, data_dir), inputs, with_place=True)


def team_scores(raw: DataFrame, inputs: ModelInputs, with_place: bool = True) -> DataFrame:
    """Mean metrics per team over all queries; a query without a line counts 0, 0, 51."""
    recs, lengths = sf.submission_lists(raw, inputs.query_ids)
    pairs = sf.team_query_pairs(raw.select("team").distinct(), inputs.query_ids)
    pq = ev.per_query_metrics(recs, inputs.gold, pairs, EvalParams(), keys=("team", "qid"), lengths=lengths)
    means = pq.groupBy("team").agg(*[ev.exact_mean(m).alias(m) for m in ev.METRICS])
    if not with_place:
        return means
    # One row per team, so the global ranking window is small.
    place = F.row_number().over(
        Window.orderBy(F.col("r_precision").desc(), F.col("ndcg").desc(), F.col("team").asc())
    )
    return means.select("team", *ev.METRICS, place.cast("int").alias("place"))


def write_submission_job(spark: SparkSession, data_dir: str, sep: str = ", ", compression: str | None = None) -> DataFrame:
    """Popularity lists written as a submission, read back as ``(line_no, line)``."""
    inputs = _inputs(spark, data_dir, True)
    lists = runs.checked_lists(inputs, runs.popularity_lists(inputs), RecommendParams().k)
    path = work_path(spark, "submission") + (".txt.gz" if compression else ".txt")
    sf.write_single_submission(lists, path, DEFAULT_TEAM, DEFAULT_EMAIL, sep, compression)
    return sf.read_text_lines(spark, path)


def write_submission_gzip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_submission_job(spark, data_dir, compression="gzip")


# -------------------------------------------------------------- prepare --


def build_music_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and sizes of all tracks, albums and artists, written as a table."""
    return save_table(music_catalog(tables.playlists(spark, data_dir)), work_path(spark, "music-catalog"))


def interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell table, saved as a Parquet table that later sessions can read."""
    return save_table(prep.interactions(tables.playlists(spark, data_dir)), work_path(spark, "interactions"))


def id_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    playlists = tables.playlists(spark, data_dir)
    return prep.id_index(playlists, prep.interactions(playlists))


def seed_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.seed_sets(tables.challenge(spark, data_dir))


def known_seeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return i.known


def unique_seed_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return prep.unique_seed_tracks(i.seeds, i.frequency)


def matrix_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return prep.matrix_summary(i.playlists, i.cells)


def track_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).frequency


def popularity_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).pool(RecommendParams().pool)


def playlist_norms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).norms


def idf_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return prep.idf_weights(i.playlists, i.frequency)


def approx_top_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.approx_top_tracks(tables.playlists(spark, data_dir))


# -------------------------------------------------------------- ranking --


def recommend_popular_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    rec = RecommendParams()
    return rk.recommend_popular(i.query_seeds, i.pool(rec.pool), rec.k)


def rank_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model part of playlist-kNN lists: the best 500 non-seed candidates."""
    i, k = _inputs(spark, data_dir, True), RecommendParams().k
    knn = PlaylistKnnParams()
    cosine = pk.playlist_cosine(i.known, i.cells, i.norms, knn.seed_cap, i.coded, knn.top_neighbors)
    scores = pk.playlist_knn_scores(pk.playlist_neighbors(cosine, knn.top_neighbors), i.cells, i.seeds, k, i.coded)
    return rk.rank_candidates(scores, i.seeds, k)


def popularity_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-kNN model lists padded to 500 from the popularity pool."""
    i = _inputs(spark, data_dir, True)
    neighbors = runs.fit_neighbors(i, persist=False)
    scores = tk.track_knn_scores(i.known, neighbors, i.seeds, i.n_playlists)
    rec = RecommendParams()
    model = rk.rank_candidates(scores, i.seeds, rec.k)
    return rk.popularity_backfill(i.query_seeds, model, i.pool(rec.pool), rec.k)


def validate_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    rec = RecommendParams()
    return rk.validate_recommendations(rk.recommend_popular(i.query_seeds, i.pool(rec.pool), rec.k), i.query_seeds, rec.k)


# ----------------------------------------------------------- evaluation --


def gold_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).gold


def prepare_challenge_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed and gold rows written as tables; the two reports are written beside them."""
    out = work_path(spark, "challenge-tables")
    prepared = ev.prepare_challenge_tables(tables.challenge(spark, data_dir), tables.holdout(spark, data_dir))
    prepared.rows.write.partitionBy("role").parquet(out + "/rows")
    prepared.holdout_without_query.write.parquet(out + "/holdout_without_query")
    prepared.query_without_holdout.write.parquet(out + "/query_without_holdout")
    return spark.read.parquet(out + "/rows").select("qid", "track_uri", "role")


def _popular_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    rec = RecommendParams()
    recs = rk.recommend_popular(i.query_seeds, i.pool(rec.pool), rec.k)
    return ev.per_query_metrics(recs, i.gold, i.query_ids)


def r_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _popular_metrics(spark, data_dir).select("qid", "r", "r_precision")


def ndcg_at_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _popular_metrics(spark, data_dir).select("qid", "ndcg")


def clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _popular_metrics(spark, data_dir).select("qid", "clicks")


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.mean_metrics(_popular_metrics(spark, data_dir))


def per_query_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-query metrics of the playlist-kNN lists, with each query's seed count."""
    i = _inputs(spark, data_dir, True)
    lists = runs.playlist_knn_lists(i)
    pq = ev.per_query_metrics(lists, i.gold, i.query_ids)
    n_seeds = i.seeds.groupBy("qid").agg(F.count(F.lit(1)).cast("int").alias("n_seeds"))
    return pq.join(n_seeds, "qid", "left").select(
        "qid",
        F.coalesce("n_seeds", F.lit(0)).cast("int").alias("n_seeds"),
        "r",
        "n_hits",
        "r_precision",
        "ndcg",
        "clicks",
    )


def seed_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return ev.seed_coverage(i.challenge, i.seeds, i.frequency)


# --------------------------------------------------------- playlist kNN --


def _cosine(i: ModelInputs, top_neighbors: int | None = None) -> DataFrame:
    return pk.playlist_cosine(i.known, i.cells, i.norms, PlaylistKnnParams().seed_cap, i.coded, top_neighbors)


def playlist_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, True)
    return pk.playlist_overlap(i.known, i.cells, PlaylistKnnParams().seed_cap, i.coded)


def playlist_cosine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cosine(_inputs(spark, data_dir, True)).select("qid", "playlist_id", "overlap", "sim")


def playlist_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    top = PlaylistKnnParams().top_neighbors
    return pk.playlist_neighbors(_cosine(_inputs(spark, data_dir, True), top), top)


def playlist_knn_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, True)
    top = PlaylistKnnParams().top_neighbors
    neighbors = pk.playlist_neighbors(_cosine(i, top), top)
    return pk.display_scores(pk.playlist_knn_scores(neighbors, i.cells, i.seeds, coded=i.coded))


def recommend_playlist_knn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.playlist_knn_lists(_inputs(spark, data_dir, True))


def playlist_similarity_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, True)
    return pk.playlist_similarity_matrix(i.cells, i.norms, coded=i.coded)


def duplicate_playlists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pk.duplicate_playlists(_inputs(spark, data_dir, True).cells)


# ------------------------------------------------------------ track kNN --


def _sample(i: ModelInputs) -> DataFrame:
    p = TrackKnnParams()
    return tk.sample_track_playlists(i.seed_tracks, i.cells, p.sample_cap, p.sample_seed)


def sample_track_playlists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sample(_inputs(spark, data_dir))


def track_cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, True)
    cooc = tk.track_cooccurrence(_sample(i), i.cells, TrackKnnParams().min_cooccurrence, i.coded)
    return cooc.select("track_uri", "neighbor_uri", "cooc")


def track_cosine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, True)
    p = TrackKnnParams()
    cooc = tk.track_cooccurrence(_sample(i), i.cells, p.min_cooccurrence, i.coded)
    return tk.track_cosine(cooc, i.frequency, p.min_similarity).select("track_uri", "neighbor_uri", "cooc", "sim")


def track_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour table, saved for later sessions."""
    return save_table(runs.fit_neighbors(_inputs(spark, data_dir, True), persist=False), work_path(spark, "track-neighbors"))


def track_knn_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, True)
    neighbors = runs.fit_neighbors(i, persist=False)
    return tk.display_scores(tk.track_knn_scores(i.known, neighbors, i.seeds, i.n_playlists))


def recommend_track_knn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, True)
    return runs.track_knn_lists(i, runs.fit_neighbors(i))


def title_cold_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists for queries that give only a title."""
    i, k = _inputs(spark, data_dir, True), RecommendParams().k
    return cold_start.recommend_by_title(i.playlists, i.challenge, i.query_seeds, i.cells, i.pool(2 * k), k)


def artist_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-neighbourhood lists padded by the seeds' artists before global popularity."""
    i = _inputs(spark, data_dir, True)
    model = persist_table(runs.track_knn_lists(i, runs.fit_neighbors(i)).where("source = 'model'"), "model-lists")
    return cold_start.artist_backfill(i.playlists, i.challenge, i.query_seeds, i.frequency, model, i.pool())


def track_similarity_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, True)
    return tk.track_similarity_matrix(i.cells, i.frequency)


def approx_track_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, True)
    return tk.approx_track_neighbors(i.cells, i.frequency)


# -------------------------------------------------------------- profile --


def dataset_statistics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.dataset_statistics_report(tables.playlists(spark, data_dir))


def check_playlists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.check_playlists(tables.playlists(spark, data_dir))


def dataset_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.dataset_summary(tables.playlists(spark, data_dir))


def approx_dataset_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_dataset_summary(tables.playlists(spark, data_dir))


def top_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.top_titles(tables.playlists(spark, data_dir))


def top_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.top_tracks(tables.playlists(spark, data_dir))


def top_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.top_artists(tables.playlists(spark, data_dir))


def edits_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.edits_histogram(tables.playlists(spark, data_dir))


def modified_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.modified_histogram(tables.playlists(spark, data_dir))


def length_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.length_histogram(tables.playlists(spark, data_dir))


def followers_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.followers_histogram(tables.playlists(spark, data_dir))


def top_descriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.top_descriptions(tables.playlists(spark, data_dir))
