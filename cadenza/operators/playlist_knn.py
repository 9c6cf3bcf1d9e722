"""Playlist neighbourhood (user-based kNN) and playlist-to-playlist similarity.

For a query with known seeds S (seeds that occur in training), a training
playlist p that shares seeds with it has

    overlap(q, p) = |S' ∩ p|   (S' = known seeds with df <= seed cap)
    sim(q, p)     = overlap / (sqrt(|S|) * sqrt(len(p)))

The ``top_neighbors`` playlists of largest sim are the neighbours; a track's
score is the sum of the sims of the neighbours holding it.  Seeds above the
frequency cap still count in |S| and are never recommended.

Ties are broken by exact arithmetic: neighbours compare on
``overlap * overlap / len`` (one division of integers, so equal cosines stay
equal) and then the smaller id; scores are summed as 9-decimal fixed-point
integers, so they do not depend on the order of summation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.config import PlaylistKnnParams, RecommendParams
from cadenza.functions.columns import fixed_point, from_fixed_point
from cadenza.functions.pairs import list_totals, shared_counts
from cadenza.functions.ranking import dense_index, topk
from cadenza.operators.prepare import QUERY_SEEDS_SQL, TRAINING_CELLS_SQL, CodedPlaylists, coded_playlists
from cadenza.operators.ranking import MODEL_BACKFILL_SQL, POOL_SQL, popularity_backfill, rank_candidates


def usable_seeds(known: DataFrame, seed_cap: int | None) -> DataFrame:
    """Known seeds that take part in overlaps (``df <= seed_cap``)."""
    if seed_cap is None:
        return known
    return known.where(F.col("df") <= F.lit(seed_cap))


def _query_lists(known: DataFrame, codes: DataFrame, seed_cap: int | None) -> DataFrame:
    """``(id, size, items)``: the usable seeds of each query as track numbers, with the count of all its known seeds."""
    usable = usable_seeds(known, seed_cap).join(codes.select("track_uri", "tid"), "track_uri")
    n_known = known.groupBy("qid").agg(F.count(F.lit(1)).alias("size"))
    items = usable.groupBy("qid").agg(F.collect_list("tid").alias("items"))
    return items.join(n_known, "qid").select(F.col("qid").alias("id"), "size", "items")


def _sized_lists(lists: DataFrame, norms: DataFrame) -> DataFrame:
    """``(id, size, items)`` of every playlist that has a length."""
    lens = norms.where(F.col("len") > F.lit(0)).select("playlist_id", F.col("len").alias("size"))
    return lists.join(lens, "playlist_id").select(F.col("playlist_id").alias("id"), "size", "items")


def playlist_overlap(
    known: DataFrame, cells: DataFrame, seed_cap: int | None = 50_000, coded: CodedPlaylists | None = None
) -> DataFrame:
    """``(qid, playlist_id, overlap)`` for playlists sharing usable seeds.

    Seeds above the cap are dropped first.  Whole lists of tracks are compared, so
    the rows of the result are not shuffled.  ``coded`` are the
    ``coded_playlists`` of ``cells``, if at hand.
    """
    codes, lists = coded or coded_playlists(cells)
    playlists = lists.select(F.col("playlist_id").alias("id"), F.size("items").alias("size"), "items")
    return shared_counts(_query_lists(known, codes, seed_cap), playlists).select(
        F.col("id").alias("qid"), F.col("other_id").alias("playlist_id"), F.col("shared").alias("overlap")
    )


def playlist_cosine(
    known: DataFrame,
    cells: DataFrame,
    norms: DataFrame,
    seed_cap: int | None = 50_000,
    coded: CodedPlaylists | None = None,
    top_neighbors: int | None = None,
) -> DataFrame:
    """``(qid, playlist_id, overlap, len, sim)`` of every overlapping playlist.

    With ``top_neighbors``, playlists that can't be among so many neighbours of a query
    may be left out.
    """
    codes, lists = coded or coded_playlists(cells)
    n_known, length = F.col("size").cast("double"), F.col("other_size").cast("double")
    return shared_counts(_query_lists(known, codes, seed_cap), _sized_lists(lists, norms), top_neighbors).select(
        F.col("id").alias("qid"),
        F.col("other_id").alias("playlist_id"),
        F.col("shared").alias("overlap"),
        F.col("other_size").alias("len"),
        (F.col("shared").cast("double") / (F.sqrt(n_known) * F.sqrt(length))).alias("sim"),
    )


def playlist_neighbors(cosine: DataFrame, top_neighbors: int | None = 1_000) -> DataFrame:
    """The ``top_neighbors`` most similar playlists per query, ``nb_rank`` 1..

    Spark keeps a partial top-n per query on the map side, so a query that
    overlaps with millions of playlists sends only its best rows onward.
    """
    key = F.col("overlap").cast("double") * F.col("overlap").cast("double") / F.col("len").cast("double")
    return topk(
        cosine.withColumn("_key", key),
        ["qid"],
        [F.col("_key").desc(), F.col("playlist_id").asc()],
        top_neighbors,
        rank_col="nb_rank",
    ).select("qid", F.col("nb_rank").cast("int"), "playlist_id", "sim")


def playlist_knn_scores(
    neighbors: DataFrame, cells: DataFrame, seeds: DataFrame, k: int | None = None, coded: CodedPlaylists | None = None
) -> DataFrame:
    """``(qid, track_uri, score_fp, n_neighbors)`` of the neighbours' tracks.

    The score is the sum of the neighbours' sims, each rounded to 9 decimals
    and summed as integers; seeds of the query are left out.  With ``k``, only the
    best ``k`` tracks of each query are named and returned.  ``coded`` are the
    ``coded_playlists`` of ``cells``, if at hand.
    """
    codes, lists = coded or coded_playlists(cells)
    weighted = neighbors.select("qid", "playlist_id", fixed_point(F.col("sim")).alias("weight"))
    held = weighted.join(lists, "playlist_id").select("qid", "items", "weight")
    own = seeds.join(codes, "track_uri").groupBy("qid").agg(F.collect_list("tid").alias("items"))
    totals = list_totals(held.unionByName(own.withColumn("weight", F.lit(None).cast("long"))), ["qid"])
    if k is not None:
        totals = topk(totals, ["qid"], [F.col("total").desc(), F.col("item").asc()], k)
    return totals.join(codes.select(F.col("tid").alias("item"), "track_uri"), "item").select(
        "qid", "track_uri", F.col("total").alias("score_fp"), F.col("count").alias("n_neighbors")
    )


def display_scores(scores: DataFrame) -> DataFrame:
    """Scores as doubles for output: ``(qid, track_uri, score, n_neighbors)``."""
    return scores.select("qid", "track_uri", from_fixed_point(F.col("score_fp")).alias("score"), "n_neighbors")


def recommend_playlist_knn(
    query_seeds: DataFrame,
    seeds: DataFrame,
    known: DataFrame,
    cells: DataFrame,
    norms: DataFrame,
    pool_ranking: DataFrame,
    knn: PlaylistKnnParams = PlaylistKnnParams(),
    rec: RecommendParams = RecommendParams(),
    coded: CodedPlaylists | None = None,
) -> DataFrame:
    """``(qid, rank, track_uri, score, source)``: model tracks, then padding.

    A query with no known seed, no overlapping playlist or no candidate left
    is served from the popularity pool alone.
    """
    coded = coded or coded_playlists(cells)
    cosine = playlist_cosine(known, cells, norms, knn.seed_cap, coded, knn.top_neighbors)
    neighbors = playlist_neighbors(cosine, knn.top_neighbors)
    scores = playlist_knn_scores(neighbors, cells, seeds, rec.k, coded)
    model = rank_candidates(scores, seeds, rec.k)
    return popularity_backfill(query_seeds, model, pool_ranking, rec.k)


# ------------------------------------------------- playlist to playlist ----


def playlist_pairs(
    cells: DataFrame,
    block_size: int = 100_000,
    left: DataFrame | None = None,
    norms: DataFrame | None = None,
    coded: CodedPlaylists | None = None,
) -> DataFrame:
    """``(playlist_id, other_id, overlap, len, other_len)`` for every pair sharing a track.

    Whole lists of tracks are compared by ``shared_counts``, in blocks of at most about
    ``block_size`` playlists.  ``left`` restricts the first id (applied
    before the comparison).  Pairs with both ids equal are included.  Lengths are
    taken from ``norms``, if given.
    """
    lists = (coded or coded_playlists(cells)).lists
    if norms is None:
        norms = lists.select("playlist_id", F.size("items").alias("len"))
    others = _sized_lists(lists, norms)
    firsts = others if left is None else others.join(left.select(F.col("playlist_id").alias("id")), "id", "left_semi")
    return shared_counts(firsts, others, block_size=block_size).toDF("playlist_id", "other_id", "overlap", "len", "other_len")


def _pair_cosine() -> Column:
    """The cosine of a row of ``playlist_pairs``."""
    return F.col("overlap").cast("double") / F.sqrt(F.col("len").cast("double") * F.col("other_len").cast("double"))


def playlist_similarity_matrix(
    cells: DataFrame, norms: DataFrame, block_size: int = 100_000, coded: CodedPlaylists | None = None
) -> DataFrame:
    """Cosine of every ordered pair of playlists sharing a track, diagonal included."""
    pairs = playlist_pairs(cells, block_size, norms=norms, coded=coded)
    return pairs.select("playlist_id", "other_id", "overlap", _pair_cosine().alias("sim"))


def similar_playlists(cells: DataFrame, norms: DataFrame, given: DataFrame, block_size: int = 100_000) -> DataFrame:
    """For each given id, all other playlists sharing a track, best first.

    Rows are ordered by ``overlap * overlap / other_len``, which is the same for
    equal cosines however they round.  All rows are sorted at once by ranges and
    each id's first place is subtracted, so no task sorts all matches of one id.
    """
    pairs = (
        playlist_pairs(cells, block_size, given, norms)
        .where(F.col("playlist_id") != F.col("other_id"))
        .select(
            "playlist_id",
            "other_id",
            (F.col("overlap") * F.col("overlap") / F.col("other_len")).alias("closeness"),
            _pair_cosine().alias("sim"),
        )
    )
    ranked = dense_index(pairs, [F.col("playlist_id").asc(), F.col("closeness").desc(), F.col("other_id").asc()])
    first = ranked.groupBy("playlist_id").agg(F.min("idx").alias("first"))
    return ranked.join(first, "playlist_id").select(
        "playlist_id", (F.col("idx") - F.col("first") + 1).cast("int").alias("sim_rank"), "other_id", "sim"
    )


def duplicate_playlists(cells: DataFrame) -> DataFrame:
    """Playlists whose non-empty track sets are identical, grouped.

    Each playlist gets a 128-bit order-free signature (two XORs of 64-bit
    hashes of its tracks) and its length, computed by aggregation without
    gathering the tracks.  Playlists of one signature are then checked
    exactly against the group's smallest id: a member counts only if all of
    its tracks are in that playlist.  Output ``(playlist_id, group_id,
    n_members, len)`` for ids with at least one duplicate.
    """
    sig = cells.groupBy("playlist_id").agg(
        F.count(F.lit(1)).cast("long").alias("len"),
        F.bit_xor(F.xxhash64("track_uri")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.concat(F.col("track_uri"), F.lit("\u0001")))).alias("_h2"),
    )
    groups = sig.groupBy("len", "_h1", "_h2").agg(
        F.min("playlist_id").alias("group_id"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > F.lit(1))
    members = sig.join(groups, ["len", "_h1", "_h2"]).select("playlist_id", "group_id", "len")
    rep_cells = cells.withColumnRenamed("playlist_id", "group_id")
    matched = (
        members.join(cells, "playlist_id")
        .join(rep_cells, ["group_id", "track_uri"], "left_semi")
        .groupBy("playlist_id", "group_id", "len")
        .agg(F.count(F.lit(1)).alias("_m"))
        .where(F.col("_m") == F.col("len"))
        .select("playlist_id", "group_id", "len")
    )
    sizes = matched.groupBy("group_id").agg(F.count(F.lit(1)).cast("long").alias("n_members"))
    return (
        matched.join(sizes, "group_id")
        .where(F.col("n_members") > F.lit(1))
        .select("playlist_id", "group_id", "n_members", "len")
    )


# ------------------------------------------------------- reference SQL ----

PLAYLIST_COSINE_CTES = """
known AS (SELECT s.qid, s.track_uri, f.df FROM seeds s JOIN freq f USING (track_uri)),
nk AS (SELECT qid, count(*) AS n_known FROM known GROUP BY qid),
pl_lens AS (SELECT playlist_id, count(*) AS len FROM cells GROUP BY playlist_id),
ov AS (
  SELECT k.qid, c.playlist_id, count(*)::BIGINT AS overlap
  FROM known k JOIN cells c USING (track_uri) WHERE k.df <= {cap} GROUP BY k.qid, c.playlist_id),
cos AS (
  SELECT ov.qid, ov.playlist_id, ov.overlap, l.len,
    ov.overlap / (sqrt(nk.n_known) * sqrt(l.len)) AS sim,
    ov.overlap::DOUBLE * ov.overlap / l.len AS key
  FROM ov JOIN pl_lens l USING (playlist_id) JOIN nk USING (qid))
"""

PLAYLIST_SCORE_CTES = """
{p}nb AS (
  SELECT qid, playlist_id, sim, nb_rank FROM (
    SELECT qid, playlist_id, sim,
      row_number() OVER (PARTITION BY qid ORDER BY key DESC, playlist_id) AS nb_rank FROM cos)
  WHERE nb_rank <= {top}),
{p}pk_scores AS (
  SELECT nb.qid, c.track_uri, sum(floor(nb.sim * 1e9 + 0.5)::BIGINT) AS score_fp,
    count(*)::BIGINT AS n_neighbors
  FROM {p}nb nb JOIN cells c USING (playlist_id)
  WHERE NOT EXISTS (SELECT 1 FROM seeds s WHERE s.qid = nb.qid AND s.track_uri = c.track_uri)
  GROUP BY nb.qid, c.track_uri)
"""


def playlist_ctes(tops: tuple[int, ...] = (1_000,), cap: int = 50_000) -> str:
    """Playlist-kNN CTEs without ``WITH``; setting ``n`` gets prefix ``pn<n>_``
    except the first, which is unprefixed."""
    parts = [PLAYLIST_COSINE_CTES.format(cap=cap)]
    for i, top in enumerate(tops):
        parts.append(PLAYLIST_SCORE_CTES.format(p="" if i == 0 else f"pn{top}_", top=top))
    return ", ".join(parts)


def _playlist_sql(cap: int = 50_000, top: int = 1_000) -> str:
    return (
        "WITH "
        + TRAINING_CELLS_SQL
        + ", "
        + QUERY_SEEDS_SQL
        + ", "
        + POOL_SQL
        + ", "
        + playlist_ctes((top,), cap)
    )


PLAYLIST_OVERLAP_SQL = _playlist_sql() + "SELECT qid, playlist_id, overlap FROM ov"
PLAYLIST_COSINE_SQL = _playlist_sql() + "SELECT qid, playlist_id, overlap, sim FROM cos"
PLAYLIST_NEIGHBORS_SQL = _playlist_sql() + "SELECT qid, nb_rank::INTEGER AS nb_rank, playlist_id, sim FROM nb"
PLAYLIST_KNN_SCORES_SQL = (
    _playlist_sql() + "SELECT qid, track_uri, score_fp / 1e9 AS score, n_neighbors FROM pk_scores"
)
RECOMMEND_PLAYLIST_KNN_SQL = (
    _playlist_sql()
    + ", "
    + MODEL_BACKFILL_SQL.format(scores="pk_scores", p="")
    + "SELECT qid, rank, track_uri, score, source FROM final_recs"
)

PLAYLIST_SIMILARITY_MATRIX_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + """, lens AS (SELECT playlist_id, count(*) AS len FROM cells GROUP BY playlist_id)
SELECT a.playlist_id, b.playlist_id AS other_id, count(*)::BIGINT AS overlap,
  count(*) / sqrt(la.len * lb.len) AS sim
FROM cells a JOIN cells b USING (track_uri)
  JOIN lens la ON la.playlist_id = a.playlist_id JOIN lens lb ON lb.playlist_id = b.playlist_id
GROUP BY a.playlist_id, b.playlist_id, la.len, lb.len"""
)

DUPLICATE_PLAYLISTS_SQL = (
    "WITH "
    + TRAINING_CELLS_SQL
    + """, sets AS (
  SELECT playlist_id, list_sort(list(track_uri)) AS s, count(*)::BIGINT AS len FROM cells GROUP BY playlist_id),
g AS (SELECT s, min(playlist_id) AS group_id, count(*)::BIGINT AS n_members FROM sets GROUP BY s HAVING count(*) > 1)
SELECT sets.playlist_id, g.group_id, g.n_members, sets.len FROM sets JOIN g USING (s)"""
)
