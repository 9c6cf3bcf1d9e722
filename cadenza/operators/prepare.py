"""From raw playlist records to the binary (playlist, track) relation.

Training records are keyed by ``pid`` or ``playlist_id``, whichever the
source file uses; records with neither are skipped.  A track URI counts when
it is neither null nor empty, URIs compare exactly, and several records of
one playlist merge as sets, so every model sees a binary relation.

Frames produced here:

- ``interactions(playlist_id, track_uri)``: the distinct cells;
- ``playlist_ids(playlist_id)``: every training id, empty playlists included;
- ``track_frequency(track_uri, df)``: playlists holding each track;
- ``popularity_ranking(track_uri, df, pop_rank)``: the popularity pool;
- ``coded_playlists``: the same cells as one list of track numbers per playlist;
- ``playlist_norms(playlist_id, len, norm)``;
- ``idf_weights(track_uri, df, weight)``;
- ``query_seeds`` / ``seed_rows`` / ``known_seeds`` for the query side.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import distinct_valid_uris, resolved_id
from cadenza.functions.partitioning import spread
from cadenza.functions.ranking import bounded_rank, dense_index
from cadenza.sources.workspace import write_table


def has_id() -> Column:
    """Row filter for records that carry an id (pushed down to the scan)."""
    return F.col("pid").isNotNull() | F.col("playlist_id").isNotNull()


def interactions(playlists: DataFrame) -> DataFrame:
    """Distinct ``(playlist_id, track_uri)`` cells of the training records.

    Repeats inside a record are removed before the explode, so the shuffle of
    the final de-duplication carries each cell of a record once; the
    de-duplication itself merges records that share an id.  Almost every
    cell is distinct, so a map-side pre-aggregation would only build a large
    hash table: the cells are hashed on both columns straight away (a long
    playlist is spread as evenly as any other) and de-duplicated after the
    shuffle.
    """
    cells = playlists.where(has_id()).select(
        resolved_id().alias("playlist_id"),
        F.explode(distinct_valid_uris(F.col("tracks.track_uri"))).alias("track_uri"),
    )
    return spread(cells, "playlist_id", "track_uri").distinct()


def playlist_ids(playlists: DataFrame) -> DataFrame:
    """Every distinct training id, playlists without a valid track included."""
    return playlists.where(has_id()).select(resolved_id().alias("playlist_id")).distinct()


def training_size(playlists: DataFrame) -> DataFrame:
    """One row ``n_playlists``: the number of distinct training ids."""
    return playlist_ids(playlists).agg(F.count(F.lit(1)).alias("n_playlists"))


def track_frequency(cells: DataFrame) -> DataFrame:
    """``df(t)``, the number of playlists holding each track, as 64-bit counts."""
    return cells.groupBy("track_uri").agg(F.count(F.lit(1)).cast("long").alias("df"))


class CodedPlaylists(NamedTuple):
    """``codes(track_uri, tid, df)`` numbers the tracks in URI order; ``lists(playlist_id, items)`` holds these numbers."""

    codes: DataFrame
    lists: DataFrame


def track_codes(frequency: DataFrame) -> DataFrame:
    """``(track_uri, tid, df)``: tracks numbered from 0 in URI order, so that ties by URI are ties by number."""
    coded = dense_index(frequency.select("track_uri", "df"), [F.col("track_uri").asc()], "tid")
    return write_table(coded.select("track_uri", F.col("tid").cast("int").alias("tid"), "df"), "track-codes")


def playlist_lists(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """``(playlist_id, items)``: the numbers of each playlist's tracks, written once for all models."""
    held = cells.join(codes.select("track_uri", "tid"), "track_uri").select("playlist_id", "tid")
    lists = spread(held, "playlist_id").groupBy("playlist_id").agg(F.collect_list("tid").alias("items"))
    return write_table(lists, "playlist-lists")


def coded_playlists(cells: DataFrame, frequency: DataFrame | None = None) -> CodedPlaylists:
    codes = track_codes(track_frequency(cells) if frequency is None else frequency)
    return CodedPlaylists(codes, playlist_lists(cells, codes))


def matrix_summary(playlists: DataFrame, cells: DataFrame) -> DataFrame:
    """Playlists (empty ones included), distinct tracks and cells, one row."""
    sizes = cells.agg(
        F.count_distinct("track_uri").alias("n_tracks"),
        F.count(F.lit(1)).alias("n_cells"),
    )
    return sizes.select(
        training_size(playlists).scalar().cast("long").alias("n_playlists"),
        F.col("n_tracks").cast("long"),
        F.col("n_cells").cast("long"),
    )


def popularity_ranking(frequency: DataFrame, pool: int | None = 10_000) -> DataFrame:
    """Tracks by ``df`` descending, then URI; the first ``pool`` of them.

    A bounded pool is a distributed ordered limit.  ``pool=None`` ranks every
    track through a range-partitioned dense index instead of one big sort.
    """
    order = [F.col("df").desc(), F.col("track_uri").asc()]
    if pool is not None:
        ranked = bounded_rank(frequency, order, pool, rank_col="pop_rank")
    else:
        ranked = dense_index(frequency, order, index_col="pop_rank").withColumn(
            "pop_rank", F.col("pop_rank") + F.lit(1)
        )
    return ranked.select("track_uri", "df", F.col("pop_rank").cast("int"))


def pool_prefix(pool_ranking: DataFrame, query_seeds: DataFrame, extra: int) -> DataFrame:
    """The pool entries any query can reach: ranks up to ``extra + max |seeds|``.

    A query skips at most its own seeds (and, when padding, its model
    tracks, counted in ``extra``) before its list is full, so later pool
    entries are never read.  Cutting the pool here bounds the array shipped
    to every task by the list length and the largest seed set, whatever the
    pool size.
    """
    reach = query_seeds.agg(F.coalesce(F.max(F.size("seeds")), F.lit(0)).alias("_m")).scalar()
    return pool_ranking.where(F.col("pop_rank") <= reach + F.lit(extra))


def pool_tracks(pool_ranking: DataFrame) -> Column:
    """The pool as one array of URIs in pool order (a scalar subquery).

    Pass the ``pool_prefix`` that the queries can reach: the array is
    evaluated once and shipped to every task.
    """
    return (
        pool_ranking.agg(
            F.sort_array(F.collect_list(F.struct("pop_rank", "track_uri"))).alias("_p")
        )
        .select(F.transform("_p", lambda x: x["track_uri"]).alias("pool"))
        .scalar()
    )


def playlist_norms(playlists: DataFrame, cells: DataFrame) -> DataFrame:
    """``len`` (cells) and ``norm = sqrt(len)`` of every training playlist."""
    lengths = cells.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("len"))
    return (
        playlist_ids(playlists)
        .join(lengths, "playlist_id", "left")
        .select(
            "playlist_id",
            F.coalesce(F.col("len"), F.lit(0)).cast("long").alias("len"),
            F.sqrt(F.coalesce(F.col("len"), F.lit(0)).cast("double")).alias("norm"),
        )
    )


def idf_weights(playlists: DataFrame, frequency: DataFrame) -> DataFrame:
    """``weight = ln(1 + N / df)`` for every training track."""
    n = training_size(playlists).scalar()
    return frequency.select(
        "track_uri",
        "df",
        F.log(F.lit(1.0) + n.cast("double") / F.col("df").cast("double")).alias("weight"),
    )


def id_index(playlists: DataFrame, cells: DataFrame) -> DataFrame:
    """Dense 0-based indices of tracks (URI order) and playlists (id order)."""
    tracks = dense_index(cells.select("track_uri").distinct(), [F.col("track_uri").asc()])
    ids = dense_index(playlist_ids(playlists), [F.col("playlist_id").asc()])
    return tracks.select(
        F.lit("track").alias("kind"),
        "idx",
        F.lit(None).cast("long").alias("key_num"),
        F.col("track_uri").alias("key_str"),
    ).unionByName(
        ids.select(
            F.lit("playlist").alias("kind"),
            "idx",
            F.col("playlist_id").alias("key_num"),
            F.lit(None).cast("string").alias("key_str"),
        )
    )


def approx_top_tracks(
    playlists: DataFrame,
    min_share: float = 0.005,
    sample_playlists: int = 200_000,
) -> DataFrame:
    """Heavy hitters: every track held by twice ``min_share`` of the playlists or more.

    A hash sample of about ``sample_playlists`` training ids is counted in
    full.  Tracks in 1.4 times ``min_share`` of it are then counted exactly over
    all playlists; at the default sizes, a track in 1% of the playlists lies 13
    standard errors above that mark.  Tracks under ``min_share`` of the
    playlists are dropped, and those in between may be missing.  At most
    ``average length / (1.4 * min_share)`` tracks can reach the mark, however many
    playlists there are.  Output ``(track_uri, df_est)``.
    """
    ids = playlists.where(has_id()).select(
        resolved_id().alias("playlist_id"), F.col("tracks.track_uri").alias("uris")
    )
    n_ids = training_size(playlists).scalar()
    buckets = 1_000_000
    keep = F.lit(float(sample_playlists * buckets)) / n_ids.cast("double")
    sampled = ids.where(F.pmod(F.xxhash64("playlist_id"), F.lit(buckets)).cast("double") < keep)
    n_sampled = sampled.agg(F.count_distinct("playlist_id")).scalar()
    sample_df = track_frequency(
        sampled.select("playlist_id", F.explode(distinct_valid_uris(F.col("uris"))).alias("track_uri")).distinct()
    )
    frequent = sample_df.where(F.col("df").cast("double") >= F.lit(1.4 * min_share) * n_sampled.cast("double"))
    return (
        ids.select("playlist_id", F.explode(distinct_valid_uris(F.col("uris"))).alias("track_uri"))
        .join(F.broadcast(frequent.select("track_uri")), "track_uri", "left_semi")
        .distinct()
        .groupBy("track_uri")
        .agg(F.count(F.lit(1)).cast("long").alias("df_est"))
        .where(F.col("df_est").cast("double") >= F.lit(min_share) * n_ids.cast("double"))
    )


# ---------------------------------------------------------------- queries --


def queries(challenge: DataFrame) -> DataFrame:
    """The distinct query ids, ``qid``, seedless queries included."""
    return challenge.select(F.col("pid").alias("qid")).where(F.col("qid").isNotNull()).distinct()


def seed_rows(challenge: DataFrame) -> DataFrame:
    """Distinct valid ``(qid, track_uri)`` seeds over all records of a query."""
    return (
        challenge.where(F.col("pid").isNotNull())
        .select(
            F.col("pid").alias("qid"),
            F.explode(distinct_valid_uris(F.col("tracks.track_uri"))).alias("track_uri"),
        )
        .distinct()
    )


def query_seeds(challenge: DataFrame) -> DataFrame:
    """One row per query: ``qid`` and its distinct seeds as an array.

    A query's array holds its own seeds only, so it is bounded by the size
    of one playlist.
    """
    per_query = seed_rows(challenge).groupBy("qid").agg(
        F.array_sort(F.collect_list("track_uri")).alias("seeds")
    )
    return queries(challenge).join(per_query, "qid", "left").select(
        "qid", F.coalesce(F.col("seeds"), F.array().cast("array<string>")).alias("seeds")
    )


def seed_sets(challenge: DataFrame) -> DataFrame:
    """``(qid, track_uri, n_seeds)``; a query without seeds gets one null row."""
    seeds = seed_rows(challenge)
    counts = seeds.groupBy("qid").agg(F.count(F.lit(1)).cast("int").alias("n_seeds"))
    with_seeds = seeds.join(counts, "qid")
    empty = (
        queries(challenge)
        .join(counts, "qid", "left_anti")
        .select("qid", F.lit(None).cast("string").alias("track_uri"), F.lit(0).alias("n_seeds"))
    )
    return with_seeds.select("qid", "track_uri", "n_seeds").unionByName(empty)


def known_seeds(seeds: DataFrame, frequency: DataFrame) -> DataFrame:
    """Seeds that occur in training, with their ``df``."""
    return seeds.join(frequency, "track_uri").select("qid", "track_uri", "df")


def unique_seed_tracks(seeds: DataFrame, frequency: DataFrame) -> DataFrame:
    """Distinct known seed URIs and the number of queries holding each."""
    return (
        seeds.join(frequency.select("track_uri"), "track_uri", "left_semi")
        .groupBy("track_uri")
        .agg(F.count(F.lit(1)).cast("long").alias("n_queries"))
    )


# ------------------------------------------------------- reference SQL ----
# DuckDB statements over the same tables, used by the tests as an
# independent statement of each result.

TRAINING_CELLS_SQL = """
recs AS (
  SELECT coalesce(pid, playlist_id) AS playlist_id, tracks
  FROM playlists WHERE coalesce(pid, playlist_id) IS NOT NULL),
ids AS (SELECT DISTINCT playlist_id FROM recs),
cells AS (
  SELECT DISTINCT playlist_id, track_uri FROM (
    SELECT playlist_id, unnest(list_transform(tracks, lambda x: x.track_uri)) AS track_uri FROM recs)
  WHERE track_uri IS NOT NULL AND track_uri <> ''),
freq AS (SELECT track_uri, count(*)::BIGINT AS df FROM cells GROUP BY track_uri),
n_train AS (SELECT count(*)::BIGINT AS n FROM ids)
"""

QUERY_SEEDS_SQL = """
qs AS (SELECT DISTINCT pid AS qid FROM challenge_playlists WHERE pid IS NOT NULL),
seeds AS (
  SELECT DISTINCT qid, track_uri FROM (
    SELECT pid AS qid, unnest(list_transform(tracks, lambda x: x.track_uri)) AS track_uri
    FROM challenge_playlists WHERE pid IS NOT NULL)
  WHERE track_uri IS NOT NULL AND track_uri <> '')
"""

INTERACTIONS_SQL = "WITH " + TRAINING_CELLS_SQL + "SELECT playlist_id, track_uri FROM cells"

TRACK_FREQUENCY_SQL = "WITH " + TRAINING_CELLS_SQL + "SELECT track_uri, df FROM freq"

MATRIX_SUMMARY_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + """SELECT (SELECT n FROM n_train) AS n_playlists,
  (SELECT count(DISTINCT track_uri) FROM cells)::BIGINT AS n_tracks,
  (SELECT count(*) FROM cells)::BIGINT AS n_cells"""
)

POPULARITY_RANKING_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + """SELECT track_uri, df, pop_rank::INTEGER AS pop_rank FROM (
  SELECT track_uri, df, row_number() OVER (ORDER BY df DESC, track_uri) AS pop_rank FROM freq)
WHERE pop_rank <= 10000"""
)

PLAYLIST_NORMS_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + """SELECT ids.playlist_id, coalesce(l.len, 0)::BIGINT AS len, sqrt(coalesce(l.len, 0)) AS norm
FROM ids LEFT JOIN (SELECT playlist_id, count(*) AS len FROM cells GROUP BY playlist_id) l
  USING (playlist_id)"""
)

IDF_WEIGHTS_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + "SELECT track_uri, df, ln(1 + (SELECT n FROM n_train)::DOUBLE / df) AS weight FROM freq"
)

ID_INDEX_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + """SELECT 'track' AS kind, (row_number() OVER (ORDER BY track_uri) - 1)::BIGINT AS idx,
  NULL::BIGINT AS key_num, track_uri AS key_str
FROM (SELECT DISTINCT track_uri FROM cells)
UNION ALL
SELECT 'playlist', (row_number() OVER (ORDER BY playlist_id) - 1)::BIGINT, playlist_id, NULL
FROM ids"""
)

SEED_SETS_SQL = (
    "WITH "
    + QUERY_SEEDS_SQL
    + """, counts AS (SELECT qid, count(*)::INTEGER AS n FROM seeds GROUP BY qid)
SELECT s.qid, s.track_uri, c.n AS n_seeds FROM seeds s JOIN counts c USING (qid)
UNION ALL
SELECT qid, NULL, 0 FROM qs WHERE qid NOT IN (SELECT qid FROM counts)"""
)

KNOWN_SEEDS_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + ", "
    + QUERY_SEEDS_SQL
    + "SELECT s.qid, s.track_uri, f.df FROM seeds s JOIN freq f USING (track_uri)"
)

UNIQUE_SEED_TRACKS_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + ", "
    + QUERY_SEEDS_SQL
    + """SELECT track_uri, count(*)::BIGINT AS n_queries FROM seeds
WHERE track_uri IN (SELECT track_uri FROM freq) GROUP BY track_uri"""
)
