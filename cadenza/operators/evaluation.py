"""Held-out evaluation: gold sets, R-precision, NDCG, clicks and their means.

With ``R`` the size of a query's gold set and ``n`` the length of its list:

- R-precision: listed gold tracks at rank <= R, divided by R (even when R
  exceeds n); 0 when R is 0;
- NDCG@k: with k' = min(k, n), DCG sums 1/log2(rank + 1) over gold tracks
  at rank <= k', the ideal DCG sums it over ranks 1..min(R, k'); 0 when R
  or k' is 0;
- clicks: floor((first gold rank - 1) / 10), or 51 without any hit.

A query missing from the holdout has an empty gold set and counts 0, 0, 51.
Means are unweighted over all queries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.config import EvalParams
from cadenza.functions.columns import distinct_valid_uris
from cadenza.operators.prepare import QUERY_SEEDS_SQL, TRAINING_CELLS_SQL, queries, seed_rows
from cadenza.operators.ranking import POOL_SQL, POPULAR_LISTS_SQL

METRICS = ("r_precision", "ndcg", "clicks")


def holdout_rows(holdout: DataFrame) -> DataFrame:
    """Distinct valid ``(qid, track_uri)`` of the complete query playlists."""
    return (
        holdout.where(F.col("pid").isNotNull())
        .select(
            F.col("pid").alias("qid"),
            F.explode(distinct_valid_uris(F.col("tracks.track_uri"))).alias("track_uri"),
        )
        .distinct()
    )


def gold_holdout(holdout: DataFrame, query_ids: DataFrame, seeds: DataFrame) -> DataFrame:
    """Complete tracks minus seeds, for query ids only."""
    return (
        holdout_rows(holdout)
        .join(query_ids, "qid", "left_semi")
        .join(seeds.select("qid", "track_uri"), ["qid", "track_uri"], "left_anti")
    )


@dataclass(frozen=True)
class ChallengeTables:
    """Clean query-side tables and the two reports about the inputs."""

    rows: DataFrame  # (qid, track_uri, role) with role 'seed' or 'gold'
    holdout_without_query: DataFrame  # (pid)
    query_without_holdout: DataFrame  # (qid)


def prepare_challenge_tables(challenge: DataFrame, holdout: DataFrame) -> ChallengeTables:
    """Seed and gold rows per query, and what does not match up."""
    qids = queries(challenge)
    seeds = seed_rows(challenge)
    gold = gold_holdout(holdout, qids, seeds)
    rows = seeds.select("qid", "track_uri", F.lit("seed").alias("role")).unionByName(
        gold.select("qid", "track_uri", F.lit("gold").alias("role"))
    )
    holdout_ids = holdout.where(F.col("pid").isNotNull()).select("pid").distinct()
    return ChallengeTables(
        rows=rows,
        holdout_without_query=holdout_ids.join(
            qids.withColumnRenamed("qid", "pid"), "pid", "left_anti"
        ),
        query_without_holdout=qids.join(
            holdout_ids.withColumnRenamed("pid", "qid"), "qid", "left_anti"
        ),
    )


def _ideal_dcg(m: Column) -> Column:
    """Sum of 1/log2(r + 1) for r = 1..m; 0 for m < 1."""
    terms = F.aggregate(
        F.sequence(F.lit(1), F.greatest(m, F.lit(1)).cast("int")),
        F.lit(0.0),
        lambda acc, r: acc + F.lit(1.0) / F.log2(r.cast("double") + F.lit(1.0)),
    )
    return F.when(m >= F.lit(1), terms).otherwise(F.lit(0.0))


def per_query_metrics(
    recs: DataFrame,
    gold: DataFrame,
    query_keys: DataFrame,
    params: EvalParams = EvalParams(),
    keys: tuple[str, ...] = ("qid",),
    lengths: DataFrame | None = None,
) -> DataFrame:
    """``(*keys, r, n_tracks, n_hits, r_precision, ndcg, clicks)`` per list.

    ``recs(*keys, rank, track_uri)`` holds each track once per list and
    ``query_keys(*keys)`` names every list to score, including those without
    rows; ``keys`` must contain ``qid``.  Gold rows are matched to the lists
    with one join; the ranks of a list's hits (at most its gold size) are
    then gathered and scored with array expressions, so no per-list state
    grows with the list length.  ``lengths(*keys, n_tracks)`` overrides the
    row count as the list length.
    """
    keys = tuple(keys)
    if lengths is None:
        lengths = recs.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n_tracks"))
    sizes = gold.groupBy("qid").agg(F.count(F.lit(1)).cast("long").alias("r"))
    hits = (
        recs.select(*keys, "track_uri", "rank")
        .join(gold.select("qid", "track_uri"), ["qid", "track_uri"], "left_semi")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("rank")).alias("hit_ranks"))
    )
    base = (
        query_keys.select(*keys)
        .join(lengths.select(*keys, "n_tracks"), list(keys), "left")
        .join(hits, list(keys), "left")
        .join(sizes, "qid", "left")
        .select(
            *keys,
            F.coalesce(F.col("r"), F.lit(0)).cast("long").alias("r"),
            F.coalesce(F.col("n_tracks"), F.lit(0)).cast("long").alias("n_tracks"),
            F.coalesce(F.col("hit_ranks"), F.array().cast("array<int>")).alias("hit_ranks"),
        )
    )
    return base.select(
        *keys,
        "r",
        "n_tracks",
        F.size("hit_ranks").cast("long").alias("n_hits"),
        *metrics_from_hit_ranks(F.col("r"), F.col("hit_ranks"), F.col("n_tracks"), params),
    )


def metrics_from_hit_ranks(r: Column, ranks: Column, n_tracks: Column, params: EvalParams = EvalParams()) -> list[Column]:
    """``r_precision``, ``ndcg`` and ``clicks`` of one list as expressions.

    ``r`` is the gold size, ``ranks`` the ascending ranks of the listed gold
    tracks and ``n_tracks`` the list length.
    """
    k_eff = F.least(F.lit(params.k).cast("long"), n_tracks.cast("long"))
    hits_at_r = F.size(F.filter(ranks, lambda x: x.cast("long") <= r))
    dcg = F.aggregate(
        F.filter(ranks, lambda x: x.cast("long") <= k_eff),
        F.lit(0.0),
        lambda acc, x: acc + F.lit(1.0) / F.log2(x.cast("double") + F.lit(1.0)),
    )
    idcg = _ideal_dcg(F.least(r, k_eff))
    first_hit = F.array_min(ranks)
    return [
        F.when(r > F.lit(0), hits_at_r.cast("double") / r.cast("double"))
        .otherwise(F.lit(0.0))
        .alias("r_precision"),
        F.when((r > F.lit(0)) & (k_eff > F.lit(0)), dcg / idcg).otherwise(F.lit(0.0)).alias("ndcg"),
        F.coalesce(
            F.floor((first_hit - F.lit(1)) / F.lit(params.page_size)).cast("int"),
            F.lit(params.miss_clicks),
        ).alias("clicks"),
    ]


def exact_mean(metric: str) -> Column:
    """The mean of a metric, summed as decimals so that no order of rows can change it."""
    return F.avg(F.col(metric).cast("decimal(20,15)")).cast("double")


def mean_metrics(per_query: DataFrame) -> DataFrame:
    """Unweighted means of the three metrics; 0, 0, 0 without queries."""
    return per_query.agg(
        *[F.coalesce(exact_mean(m), F.lit(0.0)).alias(m) for m in METRICS]
    )


def evaluate(recs: DataFrame, gold: DataFrame, query_ids: DataFrame, params: EvalParams = EvalParams()) -> DataFrame:
    """One row of mean R-precision, NDCG and clicks."""
    return mean_metrics(per_query_metrics(recs, gold, query_ids, params))


_MODEL_PRIORITY = {"track_knn": 3, "playlist_knn": 2, "popularity": 1}


def compare_models(metric_rows: DataFrame) -> DataFrame:
    """Metrics side by side, differences from ``track_knn`` and the winner.

    ``metric_rows(model, r_precision, ndcg, clicks)`` has one row per model.
    The winner has the largest R-precision; ties go to ``track_knn``, then
    ``playlist_knn``.
    """
    priority = F.coalesce(
        *[F.when(F.col("model") == F.lit(m), F.lit(p)) for m, p in _MODEL_PRIORITY.items()],
        F.lit(0),
    )
    base = metric_rows.where(F.col("model") == F.lit("track_knn")).select(
        *[F.col(m).alias(f"_base_{m}") for m in METRICS]
    )
    winner = metric_rows.agg(
        F.max_by(F.col("model"), F.struct(F.col("r_precision"), priority)).alias("winner")
    )
    return metric_rows.select(
        "model",
        *METRICS,
        *[
            (F.col(m) - base.select(f"_base_{m}").scalar()).alias(f"d_{m}")
            for m in METRICS
        ],
        winner.scalar().alias("winner"),
    )


def compare_two_models(playlist_row: DataFrame, track_row: DataFrame) -> DataFrame:
    """``playlist_knn``, ``track_knn`` and ``delta`` rows with one winner.

    ``playlist_knn`` wins only with a strictly larger R-precision.
    """
    both = playlist_row.select(F.lit("playlist_knn").alias("model"), *METRICS).unionByName(
        track_row.select(F.lit("track_knn").alias("model"), *METRICS)
    )
    p = {m: playlist_row.select(m).scalar() for m in METRICS}
    t = {m: track_row.select(m).scalar() for m in METRICS}
    delta = playlist_row.select(
        F.lit("delta").alias("model"), *[(p[m] - t[m]).alias(m) for m in METRICS]
    )
    winner = F.when(p["r_precision"] > t["r_precision"], F.lit("playlist_knn")).otherwise(
        F.lit("track_knn")
    )
    return both.unionByName(delta).select("model", *METRICS, winner.alias("winner"))


def query_categories(challenge: DataFrame) -> DataFrame:
    """``(qid, num_samples, has_title)`` of each query's record with most seeds."""
    return (
        challenge.where(F.col("pid").isNotNull())
        .groupBy(F.col("pid").alias("qid"))
        .agg(
            F.max(
                F.struct(
                    F.col("num_samples").alias("num_samples"),
                    F.size("tracks").alias("n"),
                    F.col("name").isNotNull().alias("has_title"),
                )
            ).alias("c")
        )
        .select("qid", F.col("c.num_samples").alias("num_samples"), F.col("c.has_title").alias("has_title"))
    )


def metrics_by_category(per_query_by_model: DataFrame, categories: DataFrame) -> DataFrame:
    """Mean metrics per ``(model, num_samples, has_title)``."""
    return (
        per_query_by_model.join(categories, "qid")
        .groupBy("model", "num_samples", "has_title")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_queries"),
            *[exact_mean(m).alias(m) for m in METRICS],
        )
    )


def seed_coverage(challenge: DataFrame, seeds: DataFrame, frequency: DataFrame) -> DataFrame:
    """Seeds known to training, per challenge category (``num_samples``)."""
    cats = (
        challenge.where(F.col("pid").isNotNull())
        .groupBy(F.col("pid").alias("qid"))
        .agg(F.max(F.struct(F.size("tracks").alias("n"), F.col("num_samples").alias("s"))).alias("c"))
        .select("qid", F.col("c.s").alias("num_samples"))
    )
    marked = seeds.join(
        frequency.select("track_uri", F.lit(True).alias("known")), "track_uri", "left"
    ).select("qid", "track_uri", F.coalesce("known", F.lit(False)).alias("known"))
    per_query = marked.groupBy("qid").agg(
        F.count(F.lit(1)).alias("n_seeds"), F.count_if("known").alias("n_known")
    )
    q = cats.join(per_query, "qid", "left").select(
        "qid",
        "num_samples",
        F.coalesce("n_seeds", F.lit(0)).alias("n_seeds"),
        F.coalesce("n_known", F.lit(0)).alias("n_known"),
    )
    by_cat = q.groupBy("num_samples").agg(
        F.count(F.lit(1)).cast("long").alias("n_queries"),
        F.sum("n_seeds").cast("long").alias("n_seeds"),
        F.sum("n_known").cast("long").alias("n_known"),
        F.count_if(F.col("n_known") == F.lit(0)).cast("long").alias("n_no_known"),
    )
    distinct_known = (
        marked.where("known")
        .join(cats, "qid")
        .groupBy("num_samples")
        .agg(F.count_distinct("track_uri").cast("long").alias("n_distinct_known"))
    )
    return by_cat.join(distinct_known, "num_samples", "left").select(
        "num_samples",
        "n_queries",
        "n_seeds",
        "n_known",
        "n_no_known",
        F.coalesce("n_distinct_known", F.lit(0)).cast("long").alias("n_distinct_known"),
    )


# ------------------------------------------------------- reference SQL ----

GOLD_SQL = """
hold AS (
  SELECT DISTINCT qid, track_uri FROM (
    SELECT pid AS qid, unnest(list_transform(tracks, lambda x: x.track_uri)) AS track_uri
    FROM holdout_playlists WHERE pid IS NOT NULL)
  WHERE track_uri IS NOT NULL AND track_uri <> ''),
gold AS (
  SELECT qid, track_uri FROM hold WHERE qid IN (SELECT qid FROM qs)
  EXCEPT SELECT qid, track_uri FROM seeds)
"""

GOLD_HOLDOUT_SQL = "WITH " + QUERY_SEEDS_SQL + ", " + GOLD_SQL + "SELECT qid, track_uri FROM gold"

PREPARE_CHALLENGE_TABLES_SQL = (
    "WITH "
    + QUERY_SEEDS_SQL
    + ", "
    + GOLD_SQL
    + "SELECT qid, track_uri, 'seed' AS role FROM seeds UNION ALL SELECT qid, track_uri, 'gold' FROM gold"
)


def metrics_sql(lists: str, p: str = "") -> str:
    """Per-query metrics (CTE ``{p}per_query``) of the list CTE ``lists``.

    ``lists`` has ``(qid, rank, track_uri)``; ``p`` prefixes every CTE name so
    that the metrics of several lists can share one statement.
    """
    return f"""
{p}list_lens AS (SELECT qid, count(*) AS n FROM {lists} GROUP BY qid),
{p}gr AS (SELECT g.qid, g.track_uri, l.rank FROM gold g LEFT JOIN {lists} l USING (qid, track_uri)),
{p}rr AS (SELECT qid, count(*) AS r FROM gold GROUP BY qid),
{p}pq AS (
  SELECT q.qid, coalesce(rr.r, 0)::BIGINT AS r, coalesce(lens.n, 0)::BIGINT AS n FROM qs q
  LEFT JOIN {p}rr rr USING (qid) LEFT JOIN {p}list_lens lens USING (qid)),
{p}agg AS (
  SELECT pq.qid, pq.r, pq.n,
    count(gr.rank)::BIGINT AS n_hits,
    count(CASE WHEN gr.rank <= pq.r THEN 1 END) AS hits_r,
    coalesce(sum(CASE WHEN gr.rank <= least(500, pq.n) THEN 1.0 / log2(gr.rank + 1) END), 0) AS dcg,
    min(gr.rank) AS first_hit
  FROM {p}pq pq LEFT JOIN {p}gr gr USING (qid) GROUP BY pq.qid, pq.r, pq.n),
{p}ideal AS (
  SELECT agg.qid, sum(1.0 / log2(i + 1)) AS idcg
  FROM {p}agg agg, range(1, 501) t(i) WHERE i <= least(agg.r, least(500, agg.n)) GROUP BY agg.qid),
{p}per_query AS (
  SELECT agg.qid, agg.r, agg.n, agg.n_hits,
    CASE WHEN agg.r > 0 THEN agg.hits_r::DOUBLE / agg.r ELSE 0.0 END AS r_precision,
    CASE WHEN agg.r > 0 AND least(500, agg.n) > 0 THEN agg.dcg / ideal.idcg ELSE 0.0 END AS ndcg,
    coalesce(floor((agg.first_hit - 1) / 10), 51)::INTEGER AS clicks
  FROM {p}agg agg LEFT JOIN {p}ideal ideal USING (qid))
"""


def means_sql(p: str = "", model: str | None = None) -> str:
    """A SELECT of the unweighted means of ``{p}per_query``."""
    label = f"'{model}' AS model, " if model else ""
    return (
        f"SELECT {label}coalesce(avg(r_precision), 0.0) AS r_precision, coalesce(avg(ndcg), 0.0) AS ndcg, "
        f"coalesce(avg(clicks), 0.0) AS clicks FROM {p}per_query"
    )


_POPULAR_METRICS_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + ", "
    + QUERY_SEEDS_SQL
    + ", "
    + POOL_SQL
    + ", "
    + POPULAR_LISTS_SQL
    + ", "
    + GOLD_SQL
    + ", "
    + metrics_sql("pop_recs")
)

R_PRECISION_SQL = _POPULAR_METRICS_SQL + "SELECT qid, r, r_precision FROM per_query"
NDCG_AT_K_SQL = _POPULAR_METRICS_SQL + "SELECT qid, ndcg FROM per_query"
CLICKS_SQL = _POPULAR_METRICS_SQL + "SELECT qid, clicks FROM per_query"
EVALUATE_SQL = _POPULAR_METRICS_SQL + means_sql()

SEED_COVERAGE_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + ", "
    + QUERY_SEEDS_SQL
    + """, cat AS (
  SELECT pid AS qid, arg_max(num_samples, (len(tracks), num_samples)) AS num_samples
  FROM challenge_playlists WHERE pid IS NOT NULL GROUP BY pid),
marked AS (SELECT s.qid, s.track_uri, s.track_uri IN (SELECT track_uri FROM freq) AS known FROM seeds s),
pq AS (
  SELECT c.qid, c.num_samples, count(m.track_uri) AS n_seeds, count(CASE WHEN m.known THEN 1 END) AS n_known
  FROM cat c LEFT JOIN marked m USING (qid) GROUP BY c.qid, c.num_samples)
SELECT num_samples, count(*)::BIGINT AS n_queries, sum(n_seeds)::BIGINT AS n_seeds,
  sum(n_known)::BIGINT AS n_known, count(CASE WHEN n_known = 0 THEN 1 END)::BIGINT AS n_no_known,
  (SELECT count(DISTINCT m.track_uri) FROM marked m JOIN cat c2 USING (qid)
   WHERE m.known AND c2.num_samples = pq.num_samples)::BIGINT AS n_distinct_known
FROM pq GROUP BY num_samples"""
)
