"""Track neighbourhood (item-based kNN): fit a neighbour table, then score.

Fit, for every track i that is a known seed of some query:

1. sample: i's playlists, or, when ``df(i) > sample_cap``, the ``sample_cap``
   of them with the smallest md5 of ``'<seed>:<track>:<playlist id>'``;
2. co-occurrence: for every other track j, the number of sampled playlists
   of i holding j, kept when ``>= min_cooccurrence``;
3. cosine: ``cooc / sqrt(df(i) * df(j))`` with unsampled 64-bit ``df``, kept
   when ``>= min_similarity`` (a sampled track's values shrink on purpose);
4. the ``top_k`` neighbours of largest cosine, ties compared exactly on
   ``cooc * cooc / df(j)`` and then the smaller URI.

Score: for a query, each neighbour j of its known seeds that is not a seed
gets ``sum_i ln(1 + N / df(i)) * sim(i, j)`` (weight 1 without IDF), summed
as 9-decimal fixed-point integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.config import RecommendParams, TrackKnnParams
from cadenza.functions.columns import fixed_point, from_fixed_point, md5_sample_key
from cadenza.functions.pairs import shared_counts
from cadenza.functions.partitioning import spread
from cadenza.functions.ranking import dense_index, topk, topk_split
from cadenza.sources.workspace import write_table
from cadenza.operators.prepare import (
    QUERY_SEEDS_SQL,
    TRAINING_CELLS_SQL,
    CodedPlaylists,
    coded_playlists,
    playlist_lists,
    track_codes,
)
from cadenza.operators.ranking import MODEL_BACKFILL_SQL, POOL_SQL, popularity_backfill, rank_candidates


def sample_track_playlists(
    tracks: DataFrame, cells: DataFrame, cap: int | None = 2_000, seed: int = 0
) -> DataFrame:
    """``(track_uri, playlist_id, df)``: the playlists each track is scored over.

    ``tracks(track_uri, df)`` names the tracks to fit.  The hash order makes
    the sample exact in size, uniform and the same on every run.  The cut is
    made per hash bucket of playlists first and per track after, so a track
    held by a third of all playlists is never sorted by one task.
    """
    rows = cells.join(tracks.select("track_uri", "df"), "track_uri")
    if cap is None:
        return rows.select("track_uri", "playlist_id", "df")
    keep = rows.where(F.col("df") <= F.lit(cap))
    hot = rows.where(F.col("df") > F.lit(cap)).withColumn(
        "_h", md5_sample_key(seed, F.col("track_uri"), F.col("playlist_id"))
    )
    # A track held by a third of all playlists is cut in buckets of about
    # four times the cap before its final cut, so no task sorts all of it.
    buckets = F.greatest(F.ceil(F.col("df") / F.lit(4 * cap)), F.lit(1))
    drawn = topk_split(
        hot,
        ["track_uri"],
        [F.col("_h").asc(), F.col("playlist_id").asc()],
        cap,
        buckets,
        F.col("playlist_id"),
        rank_col="_r",
    )
    return keep.select("track_uri", "playlist_id", "df").unionByName(
        drawn.select("track_uri", "playlist_id", "df")
    )


def shared_playlists(
    sample: DataFrame,
    coded: CodedPlaylists,
    min_cooccurrence: int,
    name: str,
    best: int | None = None,
    block_size: int = 100_000,
) -> DataFrame:
    """``(id, other_id, shared, size, other_size)``: sampled playlists of a track that hold another, for every pair.

    Tracks are compared as whole lists of playlist numbers, so no pair is shuffled.
    ``name`` is the column of ``coded.codes`` that identifies tracks, and sizes are their
    frequencies.  With ``best``, pairs that are not among the ``best`` neighbours of
    a track may be left out; ``name`` must be ``tid`` then.  ``block_size`` is that of ``shared_counts``.
    """
    numbered = dense_index(coded.lists, [F.col("playlist_id").asc()], "number").withColumn("number", F.col("number").cast("int"))
    code = coded.codes.select("track_uri", "tid", F.col("df").alias("size"))
    sampled = sample.select("track_uri", "playlist_id").join(code.select("track_uri", "tid"), "track_uri")
    sampled = sampled.join(numbered.select("playlist_id", "number"), "playlist_id")
    sides = []
    for held, table in ((sampled, "sampled-playlists"), (numbered.select("number", F.explode("items").alias("tid")), "track-playlists")):
        lists = spread(held.select("tid", "number"), "tid").groupBy("tid").agg(F.collect_list("number").alias("items"))
        sides.append(write_table(lists.join(code, "tid").select(F.col(name).alias("id"), "size", "items"), table))
    if best is not None:
        sides = [side.withColumn("id", F.col("id").cast("long")) for side in sides]
        # A track is its own neighbour until the next line.
        best += 1
    pairs = shared_counts(*sides, best=best, block_size=block_size, min_shared=min_cooccurrence)
    return pairs.where(F.col("id") != F.col("other_id"))


def coded_cooccurrence(
    sample: DataFrame, coded: CodedPlaylists, min_cooccurrence: int = 2, best: int | None = None
) -> DataFrame:
    """``(tid, df_i, ntid, df_j, cooc)``: co-occurrence counts on track numbers.

    With ``best``, a track keeps its ``best`` neighbours by ``cooc * cooc / df_j``, then the
    smaller number, and maybe others.
    """
    return shared_playlists(sample, coded, min_cooccurrence, "tid", best).select(
        F.col("id").cast("int").alias("tid"),
        F.col("size").alias("df_i"),
        F.col("other_id").cast("int").alias("ntid"),
        F.col("other_size").alias("df_j"),
        F.col("shared").alias("cooc"),
    )


def track_cooccurrence(
    sample: DataFrame,
    cells: DataFrame,
    min_cooccurrence: int = 2,
    coded: CodedPlaylists | None = None,
    block_size: int = 100_000,
) -> DataFrame:
    """``(track_uri, neighbor_uri, cooc, df_i, df_j)`` over each track's sampled playlists, with unsampled frequencies."""
    pairs = shared_playlists(sample, coded or coded_playlists(cells), min_cooccurrence, "track_uri", block_size=block_size)
    return pairs.toDF("track_uri", "neighbor_uri", "cooc", "df_i", "df_j")


def _cosine(cooc: Column, df_i: Column, df_j: Column) -> Column:
    return cooc.cast("double") / F.sqrt((df_i.cast("long") * df_j.cast("long")).cast("double"))


def track_cosine(cooc: DataFrame, frequency: DataFrame, min_similarity: float = 0.01) -> DataFrame:
    """``(track_uri, neighbor_uri, cooc, df_j, sim)`` with unsampled frequencies.

    Pairs that carry ``df_i`` and ``df_j`` are not joined to ``frequency`` again.
    """
    if not {"df_i", "df_j"} <= set(cooc.columns):
        cooc = cooc.join(frequency.select("track_uri", F.col("df").alias("df_i")), "track_uri")
        cooc = cooc.join(frequency.select(F.col("track_uri").alias("neighbor_uri"), F.col("df").alias("df_j")), "neighbor_uri")
    sim = _cosine(F.col("cooc"), F.col("df_i"), F.col("df_j")).alias("sim")
    return cooc.select("track_uri", "neighbor_uri", "cooc", "df_j", sim).where(F.col("sim") >= F.lit(min_similarity))


def track_neighbors(cosine: DataFrame, top_k: int | None = 100) -> DataFrame:
    """``(track_uri, nb_rank, neighbor_uri, cooc, sim)``: best ``top_k`` per track."""
    key = F.col("cooc").cast("double") * F.col("cooc").cast("double") / F.col("df_j").cast("double")
    return topk(
        cosine.withColumn("_key", key),
        ["track_uri"],
        [F.col("_key").desc(), F.col("neighbor_uri").asc()],
        top_k,
        rank_col="nb_rank",
    ).select("track_uri", F.col("nb_rank").cast("int"), "neighbor_uri", "cooc", "sim")


def coded_neighbors(pairs: DataFrame, codes: DataFrame, min_similarity: float, top_k: int | None) -> DataFrame:
    """``track_neighbors`` of ``pairs(tid, df_i, ntid, df_j, cooc)``: tracks are named once their neighbours are chosen."""
    numbered = pairs.withColumnsRenamed({"tid": "track_uri", "ntid": "neighbor_uri"})
    best = track_neighbors(track_cosine(numbered, codes, min_similarity), top_k)
    best = best.withColumnsRenamed({"track_uri": "tid", "neighbor_uri": "ntid"})
    names = codes.select("tid", "track_uri")
    return (
        best.join(names, "tid")
        .join(names.toDF("ntid", "neighbor_uri"), "ntid")
        .select("track_uri", "nb_rank", "neighbor_uri", "cooc", "sim")
    )


def fit_track_neighbors(
    seed_tracks: DataFrame,
    cells: DataFrame,
    frequency: DataFrame,
    params: TrackKnnParams = TrackKnnParams(),
    coded: CodedPlaylists | None = None,
) -> DataFrame:
    """The neighbour table for ``seed_tracks(track_uri, df)``; persist it to reuse."""
    sample = sample_track_playlists(seed_tracks, cells, params.sample_cap, params.sample_seed)
    coded = coded or coded_playlists(cells, frequency)
    pairs = coded_cooccurrence(sample, coded, params.min_cooccurrence, params.top_k)
    return coded_neighbors(pairs, coded.codes, params.min_similarity, params.top_k)


def seed_weight(n_playlists: Column, df: Column, idf: bool) -> Column:
    """``ln(1 + N / df)`` with IDF on, else 1."""
    if not idf:
        return F.lit(1.0)
    return F.log(F.lit(1.0) + n_playlists.cast("double") / df.cast("double"))


def track_knn_scores(
    known: DataFrame, neighbors: DataFrame, seeds: DataFrame, n_playlists: Column, idf: bool = True
) -> DataFrame:
    """``(qid, track_uri, score_fp, n_seeds)`` of the seeds' neighbours.

    ``known(qid, track_uri, df)`` are the known seeds.  A neighbour that is
    another seed of the query is dropped after the neighbour cut, so seeds
    can use up neighbour slots.
    """
    term = seed_weight(n_playlists, F.col("df"), idf) * F.col("sim")
    return (
        known.join(neighbors.select("track_uri", "neighbor_uri", "sim"), "track_uri")
        .select("qid", F.col("neighbor_uri").alias("track_uri"), fixed_point(term).alias("term_fp"))
        .groupBy("qid", "track_uri")
        .agg(F.sum("term_fp").alias("score_fp"), F.count(F.lit(1)).cast("long").alias("n_seeds"))
        .join(seeds.select("qid", "track_uri"), ["qid", "track_uri"], "left_anti")
    )


def display_scores(scores: DataFrame) -> DataFrame:
    """``(qid, track_uri, score, n_seeds)`` with the score as a double."""
    return scores.select("qid", "track_uri", from_fixed_point(F.col("score_fp")).alias("score"), "n_seeds")


def recommend_track_knn(
    query_seeds: DataFrame,
    seeds: DataFrame,
    known: DataFrame,
    neighbors: DataFrame,
    pool_ranking: DataFrame,
    n_playlists: Column,
    idf: bool = True,
    rec: RecommendParams = RecommendParams(),
) -> DataFrame:
    """``(qid, rank, track_uri, score, source)``: model tracks, then padding."""
    scores = track_knn_scores(known, neighbors, seeds, n_playlists, idf)
    model = rank_candidates(scores, seeds, rec.k)
    return popularity_backfill(query_seeds, model, pool_ranking, rec.k)


def track_similarity_matrix(
    cells: DataFrame,
    frequency: DataFrame,
    min_cooccurrence: int = 2,
    min_similarity: float = 0.01,
    block_size: int = 100_000,
) -> DataFrame:
    """Unsampled cosine of every ordered pair of distinct co-occurring tracks.

    Tracks are compared as whole lists of their playlists, in blocks of at most about
    ``block_size`` tracks, so no pair is shuffled.  Symmetric by construction.
    """
    cooc = track_cooccurrence(cells, cells, min_cooccurrence, coded_playlists(cells, frequency), block_size)
    return track_cosine(cooc, frequency, min_similarity).select("track_uri", "neighbor_uri", "cooc", "sim")


def approx_track_neighbors(
    cells: DataFrame,
    frequency: DataFrame,
    sketch_size: int = 2_048,
    top_k: int = 100,
    min_similarity: float = 0.01,
    spare: int = 4,
) -> DataFrame:
    """Neighbours of every track of the catalogue: ``(track_uri, nb_rank, neighbor_uri, cooc, sim)``.

    Every ``cooc`` and ``sim`` is exact.  Only which pairs of two frequent
    tracks are compared is approximate, so a pair with a track in at most
    ``sketch_size`` playlists is never missed: it is counted from that track's
    side.  Tracks in more playlists have a bottom-k MinHash sketch each, the
    ``sketch_size`` playlists with the smallest hash of their id.  The
    ``spare * top_k`` frequent tracks that fill most of a sketch for their own
    frequency are candidates, whose common playlists are then all counted.
    """
    codes = track_codes(frequency)
    frequent = F.col("df") > F.lit(sketch_size)
    rare = cells.join(frequency.where(~frequent), "track_uri", "left_semi")
    hot = write_table(cells.join(frequency.where(frequent), "track_uri"), "frequent-cells")

    columns = ("tid", "df_i", "ntid", "df_j")
    counted = coded_cooccurrence(rare, CodedPlaylists(codes, playlist_lists(cells, codes)), 1, top_k).unionByName(
        coded_cooccurrence(hot, CodedPlaylists(codes, playlist_lists(rare, codes)), 1, top_k)
    )

    sketch = topk_split(
        hot,
        ["track_uri"],
        [F.xxhash64("playlist_id").asc(), F.col("playlist_id").asc()],
        sketch_size,
        F.greatest(F.ceil(F.col("df") / F.lit(64 * sketch_size)), F.lit(1)),
        F.col("playlist_id"),
        rank_col="_r",
    )
    hot_lists = playlist_lists(hot, codes)
    hits = coded_cooccurrence(sketch, CodedPlaylists(codes, hot_lists), 1, spare * top_k)
    filled = (F.col("cooc") * F.col("cooc") / F.col("df_j")).desc()
    candidates = write_table(
        topk(hits, ["tid"], [filled, F.col("ntid").asc()], spare * top_k).select(*columns), "track-candidates"
    )
    held = hot.join(codes.select("track_uri", "tid"), "track_uri").select("playlist_id", "tid")
    common = (
        held.join(held.withColumnRenamed("tid", "ntid"), "playlist_id")
        .join(candidates, ["tid", "ntid"])
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("cooc"))
    )
    return coded_neighbors(counted.unionByName(common), codes, min_similarity, top_k)


# ------------------------------------------------------- reference SQL ----

TRACK_FIT_CTES = """
t_known AS (SELECT s.qid, s.track_uri, f.df FROM seeds s JOIN freq f USING (track_uri)),
seed_tracks AS (SELECT DISTINCT track_uri, df FROM t_known),
srows AS (SELECT c.track_uri, c.playlist_id, st.df FROM cells c JOIN seed_tracks st USING (track_uri)),
sample AS (
  SELECT track_uri, playlist_id, df FROM srows WHERE df <= {cap}
  UNION ALL
  SELECT track_uri, playlist_id, df FROM (
    SELECT track_uri, playlist_id, df, row_number() OVER (
      PARTITION BY track_uri ORDER BY md5('{seed}:' || track_uri || ':' || playlist_id::VARCHAR), playlist_id) AS r
    FROM srows WHERE df > {cap})
  WHERE r <= {cap}),
cooc AS (
  SELECT s.track_uri, c.track_uri AS neighbor_uri, count(*)::BIGINT AS cooc
  FROM sample s JOIN cells c USING (playlist_id) WHERE c.track_uri <> s.track_uri
  GROUP BY s.track_uri, c.track_uri HAVING count(*) >= {min_cooc}),
tcos AS (
  SELECT co.track_uri, co.neighbor_uri, co.cooc, fj.df AS df_j,
    co.cooc / sqrt((fi.df * fj.df)::DOUBLE) AS sim
  FROM cooc co JOIN freq fi ON fi.track_uri = co.track_uri JOIN freq fj ON fj.track_uri = co.neighbor_uri
  WHERE co.cooc / sqrt((fi.df * fj.df)::DOUBLE) >= {min_sim})
"""

TRACK_NEIGHBOR_CTES = """
{p}tnb AS (
  SELECT track_uri, nb_rank, neighbor_uri, cooc, sim FROM (
    SELECT track_uri, neighbor_uri, cooc, sim, row_number() OVER (
      PARTITION BY track_uri ORDER BY cooc::DOUBLE * cooc / df_j DESC, neighbor_uri) AS nb_rank FROM tcos)
  WHERE nb_rank <= {top_k})
"""

TRACK_SCORE_CTES = """
{p}tk_scores AS (
  SELECT k.qid, nb.neighbor_uri AS track_uri,
    sum(floor({weight} * nb.sim * 1e9 + 0.5)::BIGINT) AS score_fp, count(*)::BIGINT AS n_seeds
  FROM t_known k JOIN {nb}tnb nb USING (track_uri)
  WHERE NOT EXISTS (SELECT 1 FROM seeds s WHERE s.qid = k.qid AND s.track_uri = nb.neighbor_uri)
  GROUP BY k.qid, nb.neighbor_uri)
"""

_IDF_WEIGHT_SQL = "ln(1 + (SELECT n FROM n_train)::DOUBLE / k.df)"


def track_ctes(
    settings: tuple[tuple[int, bool], ...] = ((100, True),),
    cap: int = 2_000,
    seed: int = 0,
    min_cooc: int = 2,
    min_sim: float = 0.01,
) -> str:
    """Track-kNN CTEs without ``WITH``.  The first ``(top_k, idf)`` setting is
    unprefixed; others get ``tk<top_k>_<idf>_`` (scores) and ``tk<top_k>_``
    (neighbours)."""
    parts = [TRACK_FIT_CTES.format(cap=cap, seed=seed, min_cooc=min_cooc, min_sim=min_sim)]
    first_top = settings[0][0]
    for top_k in dict.fromkeys(t for t, _ in settings):
        parts.append(TRACK_NEIGHBOR_CTES.format(p=track_prefix(top_k, first_top), top_k=top_k))
    for i, (top_k, idf) in enumerate(settings):
        p = "" if i == 0 else f"tk{top_k}_{int(idf)}_"
        nb = track_prefix(top_k, first_top)
        parts.append(TRACK_SCORE_CTES.format(p=p, nb=nb, weight=_IDF_WEIGHT_SQL if idf else "1.0"))
    return ", ".join(parts)


def track_prefix(top_k: int, first_top: int) -> str:
    return "" if top_k == first_top else f"tk{top_k}_"


def track_sql(
    cap: int = 2_000, seed: int = 0, min_cooc: int = 2, min_sim: float = 0.01, top_k: int = 100, idf: bool = True
) -> str:
    """The track-neighbourhood statement head with the given parameters."""
    return (
        "WITH "
        + TRAINING_CELLS_SQL
        + ", "
        + QUERY_SEEDS_SQL
        + ", "
        + POOL_SQL
        + ", "
        + track_ctes(((top_k, idf),), cap, seed, min_cooc, min_sim)
    )


SAMPLE_TRACK_PLAYLISTS_SQL = track_sql() + "SELECT track_uri, playlist_id, df FROM sample"
TRACK_COOCCURRENCE_SQL = track_sql() + "SELECT track_uri, neighbor_uri, cooc FROM cooc"
TRACK_COSINE_SQL = track_sql() + "SELECT track_uri, neighbor_uri, cooc, sim FROM tcos"
TRACK_NEIGHBORS_SQL = (
    track_sql() + "SELECT track_uri, nb_rank::INTEGER AS nb_rank, neighbor_uri, cooc, sim FROM tnb"
)
TRACK_KNN_SCORES_SQL = track_sql() + "SELECT qid, track_uri, score_fp / 1e9 AS score, n_seeds FROM tk_scores"

TRACK_SIMILARITY_MATRIX_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + """SELECT a.track_uri, b.track_uri AS neighbor_uri, count(*)::BIGINT AS cooc,
  count(*) / sqrt((fa.df * fb.df)::DOUBLE) AS sim
FROM cells a JOIN cells b ON a.playlist_id = b.playlist_id AND a.track_uri <> b.track_uri
  JOIN freq fa ON fa.track_uri = a.track_uri JOIN freq fb ON fb.track_uri = b.track_uri
GROUP BY a.track_uri, b.track_uri, fa.df, fb.df
HAVING count(*) >= 2 AND count(*) / sqrt((fa.df * fb.df)::DOUBLE) >= 0.01"""
)
RECOMMEND_TRACK_KNN_SQL = (
    track_sql()
    + ", "
    + MODEL_BACKFILL_SQL.format(scores="tk_scores", p="")
    + "SELECT qid, rank, track_uri, score, source FROM final_recs"
)
