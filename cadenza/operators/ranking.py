"""Ranked lists: the popularity model, top-k of model scores, padding, checks.

A recommendation frame has one row per listed track:
``recs(qid, rank, track_uri, score, source)`` with ranks 1, 2, ...  Every
function takes the whole set of queries at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import from_fixed_point
from cadenza.functions.ranking import topk
from cadenza.operators.prepare import TRAINING_CELLS_SQL, QUERY_SEEDS_SQL, pool_prefix, pool_tracks
from cadenza.sources.workspace import remove_on_exit, work_path


def recommend_popular(query_seeds: DataFrame, pool_ranking: DataFrame, k: int = 500) -> DataFrame:
    """The first ``k`` pool tracks that are not seeds, for every query.

    Only the first ``k + |seeds|`` pool entries can reach a list, so each
    query scans that prefix of the pool array; queries are never paired
    with the whole pool.  Fewer than ``k`` rows come out when the pool runs
    out.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    reachable = pool_prefix(pool_ranking, query_seeds, k)
    pool = pool_tracks(reachable)
    seeds = F.col("seeds")
    picks = F.slice(F.array_except(F.slice(pool, 1, F.size(seeds) + F.lit(k)), seeds), 1, k)
    listed = query_seeds.select("qid", F.posexplode(picks).alias("pos", "track_uri"))
    df_of_pool = F.broadcast(reachable.select("track_uri", "df"))
    return listed.join(df_of_pool, "track_uri").select(
        "qid", (F.col("pos") + F.lit(1)).cast("int").alias("rank"), "track_uri", "df"
    )


def rank_candidates(scores: DataFrame, seeds: DataFrame, k: int = 500) -> DataFrame:
    """The ``k`` best distinct non-seed candidates of each query.

    ``scores(qid, track_uri, score_fp)`` carries the score as a fixed-point
    integer (see ``fixed_point``); ties go to the smaller URI.
    """
    candidates = scores.join(seeds.select("qid", "track_uri"), ["qid", "track_uri"], "left_anti")
    ranked = topk(
        candidates,
        ["qid"],
        [F.col("score_fp").desc(), F.col("track_uri").asc()],
        k,
    )
    return ranked.select(
        "qid",
        F.col("rank").cast("int").alias("rank"),
        "track_uri",
        from_fixed_point(F.col("score_fp")).alias("score"),
    )


def popularity_backfill(
    query_seeds: DataFrame, model_lists: DataFrame, pool_ranking: DataFrame, k: int = 500
) -> DataFrame:
    """Model tracks first, then pool tracks that are neither seeds nor listed.

    Every query of ``query_seeds`` gets rows; a query without model rows is
    served from the pool alone.  A query's model list holds at most ``k``
    rows, so it is gathered into one array, and only a ``k + |seeds| +
    |model|`` prefix of the pool is scanned for the padding.
    """
    # A query skips at most its seeds and its (at most k) model tracks.
    pool = pool_tracks(pool_prefix(pool_ranking, query_seeds, 2 * k))
    model = model_lists.groupBy("qid").agg(
        F.array_sort(F.collect_list(F.struct("rank", "track_uri", "score"))).alias("m")
    )
    q = query_seeds.join(model, "qid", "left").select(
        "qid",
        "seeds",
        F.coalesce(F.col("m"), F.array().cast("array<struct<rank:int,track_uri:string,score:double>>")).alias(
            "m"
        ),
    )
    model_tracks = F.transform("m", lambda x: x["track_uri"])
    n_model = F.size("m")
    prefix = F.slice(pool, 1, F.lit(k) + F.size("seeds") + n_model)
    # The pool is a subquery, which may not sit inside a lambda: pick the
    # padding in its own column first.
    q = q.select(
        "qid",
        "m",
        F.slice(F.array_except(prefix, F.concat(F.col("seeds"), model_tracks)), 1, F.lit(k) - n_model).alias("fill"),
    )
    fill = F.col("fill")
    items = F.concat(
        F.transform(
            "m",
            lambda x: F.struct(
                x["track_uri"].alias("track_uri"),
                x["score"].alias("score"),
                F.lit("model").alias("source"),
            ),
        ),
        F.transform(
            fill,
            lambda t: F.struct(
                t.alias("track_uri"),
                F.lit(None).cast("double").alias("score"),
                F.lit("popularity").alias("source"),
            ),
        ),
    )
    return q.select("qid", F.posexplode(items).alias("pos", "item")).select(
        "qid",
        (F.col("pos") + F.lit(1)).cast("int").alias("rank"),
        F.col("item.track_uri").alias("track_uri"),
        F.col("item.score").alias("score"),
        F.col("item.source").alias("source"),
    )


def validate_recommendations(
    recs: DataFrame, query_seeds: DataFrame, k: int = 500
) -> DataFrame:
    """Violations ``(qid, rule, n_tracks)`` of the list rules.

    Rules: ``short`` (fewer than ``k`` rows, none included), ``long``,
    ``duplicate`` (a track twice) and ``seed`` (a seed listed).
    """
    stats = recs.groupBy("qid").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.count_distinct("track_uri").alias("n_distinct"),
    )
    seed_hits = (
        recs.select("qid", "track_uri")
        .join(
            query_seeds.select("qid", F.explode("seeds").alias("track_uri")),
            ["qid", "track_uri"],
            "left_semi",
        )
        .groupBy("qid")
        .agg(F.count(F.lit(1)).alias("n_seed_hits"))
    )
    per_query = (
        query_seeds.select("qid")
        .join(stats, "qid", "left")
        .join(seed_hits, "qid", "left")
        .select(
            "qid",
            F.coalesce(F.col("n_tracks"), F.lit(0)).cast("long").alias("n_tracks"),
            F.coalesce(F.col("n_distinct"), F.lit(0)).alias("n_distinct"),
            F.coalesce(F.col("n_seed_hits"), F.lit(0)).alias("n_seed_hits"),
        )
    )
    rules = F.array_compact(
        F.array(
            F.when(F.col("n_tracks") < F.lit(k), F.lit("short")),
            F.when(F.col("n_tracks") > F.lit(k), F.lit("long")),
            F.when(F.col("n_distinct") < F.col("n_tracks"), F.lit("duplicate")),
            F.when(F.col("n_seed_hits") > F.lit(0), F.lit("seed")),
        )
    )
    return per_query.select("qid", F.explode(rules).alias("rule"), "n_tracks")


def assert_valid(violations: DataFrame, what: str = "recommendations") -> None:
    """Strict mode: raise when any violation exists, and say where all of them are written."""
    spark = violations.sparkSession
    path = work_path(spark, "violations")
    violations.write.parquet(path)
    count = spark.read.parquet(path).count()
    if count:
        raise ValueError(f"invalid {what}: {count} violations, listed in {path}")
    remove_on_exit(spark, path)


# ------------------------------------------------------- reference SQL ----

POOL_SQL = """
pool AS (
  SELECT track_uri, df, pop_rank FROM (
    SELECT track_uri, df, row_number() OVER (ORDER BY df DESC, track_uri) AS pop_rank FROM freq)
  WHERE pop_rank <= 10000)
"""

POPULAR_LISTS_SQL = """
pop_cand AS (
  SELECT q.qid, p.track_uri, p.df, p.pop_rank FROM qs q, pool p
  WHERE p.pop_rank <= 500 + (SELECT count(*) FROM seeds s WHERE s.qid = q.qid)
    AND NOT EXISTS (SELECT 1 FROM seeds s WHERE s.qid = q.qid AND s.track_uri = p.track_uri)),
pop_recs AS (
  SELECT qid, track_uri, df, rank FROM (
    SELECT qid, track_uri, df, row_number() OVER (PARTITION BY qid ORDER BY pop_rank) AS rank FROM pop_cand)
  WHERE rank <= 500)
"""

MODEL_BACKFILL_SQL = """
{p}model AS (
  SELECT qid, track_uri, score_fp, rank FROM (
    SELECT qid, track_uri, score_fp,
      row_number() OVER (PARTITION BY qid ORDER BY score_fp DESC, track_uri) AS rank FROM {scores})
  WHERE rank <= 500),
{p}nmodel AS (SELECT q.qid, count(m.track_uri) AS nm FROM qs q LEFT JOIN {p}model m USING (qid) GROUP BY q.qid),
{p}pad AS (
  SELECT qid, track_uri, rank FROM (
    SELECT q.qid, p.track_uri, nm.nm + row_number() OVER (PARTITION BY q.qid ORDER BY p.pop_rank) AS rank
    FROM qs q JOIN {p}nmodel nm USING (qid), pool p
    WHERE NOT EXISTS (SELECT 1 FROM seeds s WHERE s.qid = q.qid AND s.track_uri = p.track_uri)
      AND NOT EXISTS (SELECT 1 FROM {p}model m WHERE m.qid = q.qid AND m.track_uri = p.track_uri))
  WHERE rank <= 500),
{p}final_recs AS (
  SELECT qid, rank::INTEGER AS rank, track_uri, score_fp / 1e9 AS score, 'model' AS source FROM {p}model
  UNION ALL
  SELECT qid, rank::INTEGER, track_uri, NULL::DOUBLE, 'popularity' FROM {p}pad)
"""

RECOMMEND_POPULAR_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + ", "
    + QUERY_SEEDS_SQL
    + ", "
    + POOL_SQL
    + ", "
    + POPULAR_LISTS_SQL
    + "SELECT qid, rank::INTEGER AS rank, track_uri, df FROM pop_recs"
)

VALIDATE_POPULAR_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + ", "
    + QUERY_SEEDS_SQL
    + ", "
    + POOL_SQL
    + ", "
    + POPULAR_LISTS_SQL
    + """, st AS (
  SELECT q.qid, count(r.track_uri)::BIGINT AS n, count(DISTINCT r.track_uri) AS nd,
    count(s.track_uri) AS ns
  FROM qs q LEFT JOIN pop_recs r USING (qid)
    LEFT JOIN seeds s ON s.qid = r.qid AND s.track_uri = r.track_uri
  GROUP BY q.qid)
SELECT qid, 'short' AS rule, n AS n_tracks FROM st WHERE n < 500
UNION ALL SELECT qid, 'long', n FROM st WHERE n > 500
UNION ALL SELECT qid, 'duplicate', n FROM st WHERE nd < n
UNION ALL SELECT qid, 'seed', n FROM st WHERE ns > 0"""
)
