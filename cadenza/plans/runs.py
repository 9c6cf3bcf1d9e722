"""End-to-end recommendation runs: recommend, validate, write, evaluate.

Each run builds its lists once as a written table, checks them (a bad list
stops the run before anything is written), writes the submission and
returns the mean metrics.  Tuning and comparison jobs reuse one fitted
neighbour table for all of their settings.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.config import EvalParams, PlaylistKnnParams, RecommendParams, TrackKnnParams
from cadenza.operators import evaluation as ev
from cadenza.operators import playlist_knn as pk
from cadenza.operators import ranking as rk
from cadenza.operators import track_knn as tk
from cadenza.operators.factors import FactorParams, factor_lists, fit_factor_model
from cadenza.operators.evaluation import GOLD_SQL, means_sql, metrics_sql
from cadenza.operators.playlist_knn import playlist_ctes
from cadenza.operators.prepare import QUERY_SEEDS_SQL, TRAINING_CELLS_SQL
from cadenza.operators.ranking import MODEL_BACKFILL_SQL, POOL_SQL, POPULAR_LISTS_SQL
from cadenza.operators.track_knn import track_ctes
from cadenza.plans.inputs import ModelInputs, persist_table
from cadenza.sources.submission_files import write_submission
from cadenza.sources.workspace import work_path


@dataclass(frozen=True)
class SubmissionTarget:
    """Where and as whom a run writes its submission; ``path=None`` picks a
    fresh folder below the checkpoint folder."""

    team: str
    email: str
    path: str | None = None
    sep: str = ", "
    gzip_copy: bool = False


def popularity_lists(inputs: ModelInputs, rec: RecommendParams = RecommendParams()) -> DataFrame:
    recs = rk.recommend_popular(inputs.query_seeds, inputs.pool(rec.pool), rec.k)
    return recs.select(
        "qid", "rank", "track_uri", F.lit(None).cast("double").alias("score"), F.lit("popularity").alias("source")
    )


def playlist_knn_lists(
    inputs: ModelInputs,
    knn: PlaylistKnnParams = PlaylistKnnParams(),
    rec: RecommendParams = RecommendParams(),
) -> DataFrame:
    return pk.recommend_playlist_knn(
        inputs.query_seeds,
        inputs.seeds,
        inputs.known,
        inputs.cells,
        inputs.norms,
        inputs.pool(rec.pool),
        knn,
        rec,
        inputs.coded,
    )


def fit_neighbors(inputs: ModelInputs, params: TrackKnnParams = TrackKnnParams(), persist: bool = True) -> DataFrame:
    """The track neighbour table for the queries' known seeds."""
    table = tk.fit_track_neighbors(inputs.seed_tracks, inputs.cells, inputs.frequency, params, inputs.coded)
    return persist_table(table, "track_neighbors") if persist else table


def track_knn_lists(
    inputs: ModelInputs,
    neighbors: DataFrame,
    idf: bool = True,
    rec: RecommendParams = RecommendParams(),
) -> DataFrame:
    return tk.recommend_track_knn(
        inputs.query_seeds,
        inputs.seeds,
        inputs.known,
        neighbors,
        inputs.pool(rec.pool),
        inputs.n_playlists,
        idf,
        rec,
    )


def checked_lists(inputs: ModelInputs, lists: DataFrame, k: int) -> DataFrame:
    """Persist the lists and stop if any list breaks a rule."""
    table = persist_table(lists, "lists")
    rk.assert_valid(rk.validate_recommendations(table, inputs.query_seeds, k))
    return table


def submit(recs: DataFrame, target: SubmissionTarget) -> str:
    path = target.path or work_path(recs.sparkSession, "submission")
    write_submission(recs, path, target.team, target.email, target.sep)
    if target.gzip_copy:
        write_submission(recs, path.rstrip("/") + "-gz", target.team, target.email, target.sep, compression="gzip")
    return path


def model_metrics(
    inputs: ModelInputs, lists: DataFrame, model: str, params: EvalParams = EvalParams()
) -> DataFrame:
    means = ev.evaluate(lists, inputs.gold, inputs.query_ids, params)
    return means.select(F.lit(model).alias("model"), *ev.METRICS)


def run_model(
    inputs: ModelInputs,
    lists: DataFrame,
    model: str,
    k: int,
    target: SubmissionTarget | None,
) -> DataFrame:
    """Validate, write and evaluate one model's lists."""
    table = checked_lists(inputs, lists, k)
    if target is not None:
        submit(table, target)
    return model_metrics(inputs, table, model)


def popularity_baseline_run(
    inputs: ModelInputs, target: SubmissionTarget | None, rec: RecommendParams = RecommendParams()
) -> DataFrame:
    """The popularity model end to end; one metrics row ``popularity``."""
    return run_model(inputs, popularity_lists(inputs, rec), "popularity", rec.k, target)


def playlist_knn_run(
    inputs: ModelInputs,
    target: SubmissionTarget | None,
    knn: PlaylistKnnParams = PlaylistKnnParams(),
    rec: RecommendParams = RecommendParams(),
) -> DataFrame:
    """Playlist kNN end to end; one metrics row ``playlist_knn``."""
    return run_model(inputs, playlist_knn_lists(inputs, knn, rec), "playlist_knn", rec.k, target)


def track_knn_run(
    inputs: ModelInputs,
    target: SubmissionTarget | None,
    params: TrackKnnParams = TrackKnnParams(),
    rec: RecommendParams = RecommendParams(),
) -> DataFrame:
    """Track kNN end to end with a persisted neighbour table; one row ``track_knn``."""
    neighbors = fit_neighbors(inputs, params)
    lists = track_knn_lists(inputs, neighbors, params.idf, rec)
    return run_model(inputs, lists, "track_knn", rec.k, target)


def compare_models_run(
    inputs: ModelInputs,
    target: SubmissionTarget | None = None,
    rec: RecommendParams = RecommendParams(),
) -> DataFrame:
    """Playlist kNN against track kNN: both rows, ``delta`` and the winner."""
    p = playlist_knn_run(inputs, _suffixed(target, "playlist"), rec=rec)
    t = track_knn_run(inputs, _suffixed(target, "track"), rec=rec)
    return ev.compare_two_models(persist_table(p, "metrics"), persist_table(t, "metrics"))


class FactorRun(NamedTuple):
    """``lists`` of every query, and ``metrics`` of the model and of popularity over the queries it can serve."""

    lists: DataFrame
    metrics: DataFrame


def factor_model_run(
    inputs: ModelInputs, path: str, params: FactorParams = FactorParams(), rec: RecommendParams = RecommendParams()
) -> FactorRun:
    """Learn latent factors from the training cells, list tracks for every query and compare with popularity.

    The model is saved below ``path`` (see ``load_factor_model``), with a table
    ``metrics`` beside it.  Queries without a known seed get the popularity list,
    with null scores.
    """
    model = fit_factor_model(inputs.cells, params)
    model.save(path)
    popular = persist_table(popularity_lists(inputs, rec), "lists")
    served = persist_table(inputs.known.select("qid").distinct(), "served-queries")
    own = factor_lists(model, inputs.seeds, rec.k).unionByName(
        popular.join(served, "qid", "left_anti").select("qid", "rank", "track_uri", "score")
    )
    lists = persist_table(own, "lists")
    violations = rk.validate_recommendations(lists, inputs.query_seeds, rec.k)
    # Lists are as long as asked for, unless training has no more tracks to offer.
    offered = inputs.frequency.agg(F.count("*")).scalar() - F.size("seeds")
    complete = inputs.query_seeds.where(offered >= rec.k).select("qid")
    rk.assert_valid(violations.where("rule != 'short'").unionByName(violations.where("rule = 'short'").join(complete, "qid", "left_semi")))
    rows = [
        ev.evaluate(table, inputs.gold, served).select(F.lit(name).alias("model"), *ev.METRICS)
        for name, table in (("factors", lists), ("popularity", popular))
    ]
    rows[0].unionByName(rows[1]).write.parquet(f"{path}/metrics")
    return FactorRun(lists, inputs.spark.read.parquet(f"{path}/metrics"))


def _suffixed(target: SubmissionTarget | None, suffix: str) -> SubmissionTarget | None:
    if target is None or target.path is None:
        return target
    return replace(target, path=f"{target.path.rstrip('/')}-{suffix}")


def three_model_lists(inputs: ModelInputs, rec: RecommendParams = RecommendParams()) -> dict[str, DataFrame]:
    """Persisted lists of the three models with default parameters."""
    neighbors = fit_neighbors(inputs)
    return {
        "popularity": persist_table(popularity_lists(inputs, rec), "lists"),
        "playlist_knn": persist_table(playlist_knn_lists(inputs, rec=rec), "lists"),
        "track_knn": persist_table(track_knn_lists(inputs, neighbors, rec=rec), "lists"),
    }


def compare_models(inputs: ModelInputs, rec: RecommendParams = RecommendParams()) -> DataFrame:
    """The three models side by side with differences and the winner."""
    lists = three_model_lists(inputs, rec)
    rows = None
    for model, table in lists.items():
        m = model_metrics(inputs, table, model)
        rows = m if rows is None else rows.unionByName(m)
    return ev.compare_models(persist_table(rows, "metrics"))


def per_query_by_model(inputs: ModelInputs, rec: RecommendParams = RecommendParams()) -> DataFrame:
    """Per-query metrics of the three models, with a ``model`` column."""
    out = None
    for model, table in three_model_lists(inputs, rec).items():
        pq = ev.per_query_metrics(table, inputs.gold, inputs.query_ids).withColumn("model", F.lit(model))
        out = pq if out is None else out.unionByName(pq)
    return out


def metrics_by_category(inputs: ModelInputs, rec: RecommendParams = RecommendParams()) -> DataFrame:
    """Mean metrics per challenge category for each model."""
    return ev.metrics_by_category(per_query_by_model(inputs, rec), ev.query_categories(inputs.challenge))


PLAYLIST_NEIGHBOR_SETTINGS = (10, 50, 100, 500, 1000)
TRACK_NEIGHBOR_SETTINGS = (10, 50, 100)


def tune_playlist_neighbors(
    inputs: ModelInputs,
    settings: tuple[int, ...] = PLAYLIST_NEIGHBOR_SETTINGS,
    rec: RecommendParams = RecommendParams(),
) -> DataFrame:
    """Mean metrics of playlist kNN for each neighbour count, best flagged.

    The neighbours are ranked once for the largest count and persisted; a
    smaller count takes a prefix of that ranking.
    """
    knn = PlaylistKnnParams(top_neighbors=max(settings))
    cosine = pk.playlist_cosine(
        inputs.known, inputs.cells, inputs.norms, knn.seed_cap, inputs.coded, knn.top_neighbors
    )
    ranked = persist_table(pk.playlist_neighbors(cosine, knn.top_neighbors), "playlist_neighbors")
    pool = inputs.pool(rec.pool)
    rows = None
    for n in settings:
        neighbors = ranked.where(F.col("nb_rank") <= F.lit(n))
        scores = pk.playlist_knn_scores(neighbors, inputs.cells, inputs.seeds, rec.k, inputs.coded)
        model = rk.rank_candidates(scores, inputs.seeds, rec.k)
        lists = persist_table(rk.popularity_backfill(inputs.query_seeds, model, pool, rec.k), "lists")
        m = ev.evaluate(lists, inputs.gold, inputs.query_ids).select(F.lit(n).alias("top_neighbors"), *ev.METRICS)
        rows = m if rows is None else rows.unionByName(m)
    rows = persist_table(rows, "metrics")
    best = rows.agg(F.min_by("top_neighbors", F.struct(-F.col("r_precision"), F.col("top_neighbors")))).scalar()
    return rows.select(
        F.col("top_neighbors").cast("int"), *ev.METRICS, (F.col("top_neighbors") == best).alias("best")
    )


def tune_track_neighbors(
    inputs: ModelInputs,
    settings: tuple[int, ...] = TRACK_NEIGHBOR_SETTINGS,
    rec: RecommendParams = RecommendParams(),
) -> DataFrame:
    """Mean metrics of track kNN per neighbour count, with IDF on and off.

    One neighbour table is fitted for the largest count; smaller counts take
    a prefix of each track's ranking.
    """
    table = fit_neighbors(inputs, TrackKnnParams(top_k=max(settings)))
    pool = inputs.pool(rec.pool)
    rows = None
    for n in settings:
        neighbors = table.where(F.col("nb_rank") <= F.lit(n))
        for idf in (True, False):
            scores = tk.track_knn_scores(inputs.known, neighbors, inputs.seeds, inputs.n_playlists, idf)
            model = rk.rank_candidates(scores, inputs.seeds, rec.k)
            lists = persist_table(rk.popularity_backfill(inputs.query_seeds, model, pool, rec.k), "lists")
            m = ev.evaluate(lists, inputs.gold, inputs.query_ids).select(
                F.lit(n).alias("top_k"), F.lit(idf).alias("idf"), *ev.METRICS
            )
            rows = m if rows is None else rows.unionByName(m)
    rows = persist_table(rows, "metrics")
    order = F.struct(-F.col("r_precision"), F.col("top_k"), ~F.col("idf"))
    best = rows.agg(F.min_by(F.struct("top_k", "idf"), order).alias("b"))
    b_top = best.select("b.top_k").scalar()
    b_idf = best.select("b.idf").scalar()
    return rows.select(
        F.col("top_k").cast("int"),
        "idf",
        *ev.METRICS,
        ((F.col("top_k") == b_top) & (F.col("idf") == b_idf)).alias("best"),
    )


# ------------------------------------------------------- reference SQL ----
# DuckDB statements of the run results over the same tables, built from the
# operators' fragments; the tests compare the runs with them.

def _runs_head(tops: tuple[int, ...] = (1_000,), track_settings: tuple[tuple[int, bool], ...] = ((100, True),)) -> str:
    return ", ".join(
        [
            "WITH " + TRAINING_CELLS_SQL,
            QUERY_SEEDS_SQL,
            POOL_SQL,
            POPULAR_LISTS_SQL,
            GOLD_SQL,
            playlist_ctes(tops),
            track_ctes(track_settings),
        ]
    )


_MODEL_CTES = ", ".join(
    [
        metrics_sql("pop_recs", "po_"),
        MODEL_BACKFILL_SQL.format(scores="pk_scores", p="pl_"),
        metrics_sql("pl_final_recs", "pl_"),
        MODEL_BACKFILL_SQL.format(scores="tk_scores", p="tr_"),
        metrics_sql("tr_final_recs", "tr_"),
    ]
)

_THREE_MODELS = _runs_head() + ", " + _MODEL_CTES

POPULARITY_BASELINE_RUN_SQL = _THREE_MODELS + means_sql("po_", "popularity")
PLAYLIST_KNN_RUN_SQL = _THREE_MODELS + means_sql("pl_", "playlist_knn")
TRACK_KNN_RUN_SQL = _THREE_MODELS + means_sql("tr_", "track_knn")

_MEANS_CTE = (
    ", m AS ("
    + means_sql("po_", "popularity")
    + " UNION ALL "
    + means_sql("pl_", "playlist_knn")
    + " UNION ALL "
    + means_sql("tr_", "track_knn")
    + ")\n"
)

COMPARE_MODELS_SQL = (
    _THREE_MODELS
    + _MEANS_CTE
    + """SELECT model, r_precision, ndcg, clicks,
  r_precision - (SELECT r_precision FROM m WHERE model = 'track_knn') AS d_r_precision,
  ndcg - (SELECT ndcg FROM m WHERE model = 'track_knn') AS d_ndcg,
  clicks - (SELECT clicks FROM m WHERE model = 'track_knn') AS d_clicks,
  (SELECT model FROM m ORDER BY r_precision DESC,
     CASE model WHEN 'track_knn' THEN 0 WHEN 'playlist_knn' THEN 1 ELSE 2 END LIMIT 1) AS winner
FROM m"""
)

COMPARE_MODELS_RUN_SQL = (
    _THREE_MODELS
    + _MEANS_CTE
    + """, p AS (SELECT * FROM m WHERE model = 'playlist_knn'), t AS (SELECT * FROM m WHERE model = 'track_knn'),
w AS (SELECT CASE WHEN p.r_precision > t.r_precision THEN 'playlist_knn' ELSE 'track_knn' END AS winner FROM p, t)
SELECT model, r_precision, ndcg, clicks, (SELECT winner FROM w) AS winner FROM p
UNION ALL SELECT model, r_precision, ndcg, clicks, (SELECT winner FROM w) FROM t
UNION ALL SELECT 'delta', p.r_precision - t.r_precision, p.ndcg - t.ndcg, p.clicks - t.clicks,
  (SELECT winner FROM w) FROM p, t"""
)

METRICS_BY_CATEGORY_SQL = (
    _THREE_MODELS
    + """, cat AS (
  SELECT pid AS qid, max({'s': num_samples, 'n': len(tracks), 't': name IS NOT NULL}) AS c
  FROM challenge_playlists WHERE pid IS NOT NULL GROUP BY pid),
allq AS (
  SELECT 'popularity' AS model, * FROM po_per_query UNION ALL SELECT 'playlist_knn', * FROM pl_per_query
  UNION ALL SELECT 'track_knn', * FROM tr_per_query)
SELECT model, cat.c.s AS num_samples, cat.c.t AS has_title, count(*)::BIGINT AS n_queries,
  avg(r_precision) AS r_precision, avg(ndcg) AS ndcg, avg(clicks) AS clicks
FROM allq JOIN cat USING (qid) GROUP BY ALL"""
)

PER_QUERY_METRICS_SQL = (
    _THREE_MODELS
    + """, ns AS (SELECT qid, count(*)::INTEGER AS n_seeds FROM seeds GROUP BY qid)
SELECT qid, coalesce(ns.n_seeds, 0)::INTEGER AS n_seeds, r, n_hits, r_precision, ndcg, clicks
FROM pl_per_query LEFT JOIN ns USING (qid)"""
)


def _tune_playlist_sql(tops: tuple[int, ...] = PLAYLIST_NEIGHBOR_SETTINGS) -> str:
    parts = []
    selects = []
    for i, top in enumerate(tops):
        scores = ("" if i == 0 else f"pn{top}_") + "pk_scores"
        p = f"tp{top}_"
        parts.append(MODEL_BACKFILL_SQL.format(scores=scores, p=p))
        parts.append(metrics_sql(f"{p}final_recs", p))
        selects.append(means_sql(p).replace("SELECT ", f"SELECT {top} AS top_neighbors, ", 1))
    return (
        _runs_head(tops)
        + ", "
        + ", ".join(parts)
        + ", s AS ("
        + " UNION ALL ".join(selects)
        + """)
SELECT top_neighbors::INTEGER AS top_neighbors, r_precision, ndcg, clicks,
  top_neighbors = (SELECT top_neighbors FROM s ORDER BY r_precision DESC, top_neighbors LIMIT 1) AS best
FROM s"""
    )


def _tune_track_sql(tops: tuple[int, ...] = TRACK_NEIGHBOR_SETTINGS) -> str:
    settings = tuple((t, idf) for t in tops for idf in (True, False))
    parts = []
    selects = []
    for i, (top, idf) in enumerate(settings):
        scores = ("" if i == 0 else f"tk{top}_{int(idf)}_") + "tk_scores"
        p = f"tt{top}_{int(idf)}_"
        parts.append(MODEL_BACKFILL_SQL.format(scores=scores, p=p))
        parts.append(metrics_sql(f"{p}final_recs", p))
        selects.append(means_sql(p).replace("SELECT ", f"SELECT {top} AS top_k, {str(idf).upper()} AS idf, ", 1))
    return (
        _runs_head(track_settings=settings)
        + ", "
        + ", ".join(parts)
        + ", s AS ("
        + " UNION ALL ".join(selects)
        + """), b AS (SELECT top_k, idf FROM s ORDER BY r_precision DESC, top_k, idf DESC LIMIT 1)
SELECT s.top_k::INTEGER AS top_k, s.idf, r_precision, ndcg, clicks,
  (s.top_k = b.top_k AND s.idf = b.idf) AS best
FROM s, b"""
    )


TUNE_PLAYLIST_NEIGHBORS_SQL = _tune_playlist_sql()
TUNE_TRACK_NEIGHBORS_SQL = _tune_track_sql()
