"""Dataset profiling and data-quality checks over raw playlist records.

A *record* is a row of the playlists table that carries an id.  Exact copies
of a row count once.  Rather than shuffling whole nested rows to find the
copies, each row gets a 128-bit content key (two 64-bit hashes of all of its
columns); every statistic first reduces a row to the few values it needs on
the map side, then de-duplicates those narrow rows by ``(id, key)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cadenza.functions.columns import normalize_text, resolved_id, utc_date, valid_uris
from cadenza.functions.ranking import bounded_rank
from cadenza.operators.prepare import has_id
from cadenza.sources.workspace import write_table

TOP_N = 20


def _nulls(playlists: DataFrame) -> list[Column]:
    """Which values of a row are null, in columns and in the entries of nested tables.

    Spark's hashes pass over nulls, so without these a value would hash alike in either of two columns.
    """
    flags = [F.col(name).isNull() for name in playlists.columns]
    for field in playlists.schema:
        if isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StructType):
            for part in field.dataType.elementType.names:
                flags.append(F.transform(F.col(field.name)[part], F.isnull))
    return flags


def with_record_key(playlists: DataFrame) -> DataFrame:
    """Add ``_rec``, a 128-bit content key of the whole row, and ``_id``."""
    cols = [*(F.col(c) for c in playlists.columns), *_nulls(playlists)]
    return playlists.select(
        "*",
        resolved_id().alias("_id"),
        F.struct(
            F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit("record"), *cols).alias("b")
        ).alias("_rec"),
    )


def distinct_records(playlists: DataFrame, values: Sequence[Column], with_id: bool = True) -> DataFrame:
    """One row per distinct record holding only ``values``.

    ``values`` are computed on the map side from the nested row; only those
    narrow columns and the key travel through the shuffle.  Copies hold the
    same values, so any of them represents the record.
    """
    keyed = with_record_key(playlists)
    if with_id:
        keyed = keyed.where(F.col("_id").isNotNull())
    narrow = keyed.select("_id", "_rec", *values)
    names = [c for c in narrow.columns if c not in ("_id", "_rec")]
    return narrow.groupBy("_id", "_rec").agg(*[F.any_value(c).alias(c) for c in names])


def _top(values: DataFrame, value_col: str, label: str, n: int = TOP_N) -> DataFrame:
    """``(rank, label, count)``: the ``n`` most frequent values, ties by value."""
    counts = values.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(
        F.count(F.lit(1)).cast("long").alias("count")
    )
    ranked = bounded_rank(counts, [F.col("count").desc(), F.col(value_col).asc()], n)
    return ranked.select(F.col("rank").cast("int"), F.col(value_col).alias(label), "count")


def _top_weighted(values: DataFrame, value_col: str, label: str, n: int = TOP_N) -> DataFrame:
    counts = values.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(
        F.sum("n").cast("long").alias("count")
    )
    ranked = bounded_rank(counts, [F.col("count").desc(), F.col(value_col).asc()], n)
    return ranked.select(F.col("rank").cast("int"), F.col(value_col).alias(label), "count")


def _entry_counts(playlists: DataFrame, value, name: str) -> DataFrame:
    """``(value, n)``: each value's entries in one distinct record.

    ``value`` maps a track struct to the value.  Each row reduces its
    entries with a valid URI to an array of values on the map side; copies
    of a record then collapse to one array before the values are counted.
    """
    valid = F.filter("tracks", lambda t: t["track_uri"].isNotNull() & (t["track_uri"] != F.lit("")))
    recs = distinct_records(playlists, [F.transform(valid, value).alias("_values")])
    return recs.select("_id", "_rec", F.explode("_values").alias(name)).groupBy("_id", "_rec", name).agg(
        F.count(F.lit(1)).alias("n")
    )


def top_titles(playlists: DataFrame, n: int = TOP_N) -> DataFrame:
    recs = distinct_records(playlists, [normalize_text(F.col("name")).alias("title")])
    return _top(recs, "title", "title", n)


def top_tracks(playlists: DataFrame, n: int = TOP_N) -> DataFrame:
    def label(t):
        return F.concat(t["track_name"], F.lit(" by "), t["artist_name"])

    return _top_weighted(_entry_counts(playlists, label, "label"), "label", "label", n)


def top_artists(playlists: DataFrame, n: int = TOP_N) -> DataFrame:
    counts = _entry_counts(playlists, lambda t: t["artist_name"], "artist_name")
    return _top_weighted(counts, "artist_name", "artist_name", n)


def edits_histogram(playlists: DataFrame, n: int = TOP_N) -> DataFrame:
    return _top(distinct_records(playlists, [F.col("num_edits")]), "num_edits", "num_edits", n)


def modified_histogram(playlists: DataFrame, n: int = TOP_N) -> DataFrame:
    recs = distinct_records(playlists, [utc_date(F.col("modified_at")).alias("modified_date")])
    return _top(recs, "modified_date", "modified_date", n)


def length_histogram(playlists: DataFrame, n: int = TOP_N) -> DataFrame:
    return _top(distinct_records(playlists, [F.col("num_tracks")]), "num_tracks", "num_tracks", n)


def followers_histogram(playlists: DataFrame, n: int = TOP_N) -> DataFrame:
    return _top(distinct_records(playlists, [F.col("num_followers")]), "num_followers", "num_followers", n)


def top_descriptions(playlists: DataFrame, n: int = TOP_N) -> DataFrame:
    recs = distinct_records(playlists, [normalize_text(F.col("description")).alias("description")])
    return _top(recs, "description", "description", n)


def dataset_summary(playlists: DataFrame) -> DataFrame:
    """Headline counts of the distinct records and their entries, one row."""
    recs = distinct_records(
        playlists,
        [
            F.size("tracks").alias("n_entries"),
            (F.col("description").isNotNull() & (F.trim(F.col("description")) != F.lit(""))).alias("has_desc"),
        ],
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_playlists"),
        F.coalesce(F.sum("n_entries"), F.lit(0)).cast("long").alias("n_entries"),
        F.count_if("has_desc").cast("long").alias("n_with_description"),
    )
    keyed = playlists.where(has_id())
    uris = keyed.select(F.explode("tracks").alias("t")).agg(
        F.count_distinct(F.when(F.col("t.track_uri") != F.lit(""), F.col("t.track_uri"))).cast("long").alias("n_tracks"),
        F.count_distinct(F.when(F.col("t.album_uri") != F.lit(""), F.col("t.album_uri"))).cast("long").alias("n_albums"),
        F.count_distinct(F.when(F.col("t.artist_uri") != F.lit(""), F.col("t.artist_uri"))).cast("long").alias("n_artists"),
    )
    titles = keyed.agg(
        F.count_distinct("name").cast("long").alias("n_titles"),
        F.count_distinct(normalize_text(F.col("name"))).cast("long").alias("n_normalized_titles"),
    )
    u = {c: uris.select(c).scalar() for c in ("n_tracks", "n_albums", "n_artists")}
    t = {c: titles.select(c).scalar() for c in ("n_titles", "n_normalized_titles")}
    return recs.select(
        "n_playlists",
        "n_entries",
        u["n_tracks"].alias("n_tracks"),
        u["n_albums"].alias("n_albums"),
        u["n_artists"].alias("n_artists"),
        t["n_titles"].alias("n_titles"),
        t["n_normalized_titles"].alias("n_normalized_titles"),
        "n_with_description",
        F.when(
            F.col("n_playlists") > F.lit(0),
            F.col("n_entries").cast("double") / F.col("n_playlists").cast("double"),
        ).alias("avg_length"),
    )


def approx_dataset_summary(playlists: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact record and entry counts, approximate distinct counts (HyperLogLog++).

    With a relative standard deviation of 0.5%, each estimate lies within 2%
    of the exact count with far more than 95% confidence, and the sketches
    merge on the map side, so no distinct value is shuffled.
    """
    exact = dataset_summary_counts(playlists)
    keyed = playlists.where(has_id())
    approx = keyed.select(F.explode("tracks").alias("t")).agg(
        F.approx_count_distinct(F.when(F.col("t.track_uri") != F.lit(""), F.col("t.track_uri")), rsd)
        .cast("long")
        .alias("n_tracks"),
        F.approx_count_distinct(F.when(F.col("t.album_uri") != F.lit(""), F.col("t.album_uri")), rsd)
        .cast("long")
        .alias("n_albums"),
        F.approx_count_distinct(F.when(F.col("t.artist_uri") != F.lit(""), F.col("t.artist_uri")), rsd)
        .cast("long")
        .alias("n_artists"),
    )
    titles = keyed.agg(
        F.approx_count_distinct(normalize_text(F.col("name")), rsd).cast("long").alias("n_normalized_titles")
    )
    a = {c: approx.select(c).scalar() for c in ("n_tracks", "n_albums", "n_artists")}
    return exact.select(
        "n_playlists",
        "n_entries",
        a["n_tracks"].alias("n_tracks"),
        a["n_albums"].alias("n_albums"),
        a["n_artists"].alias("n_artists"),
        titles.select("n_normalized_titles").scalar().alias("n_normalized_titles"),
    )


def dataset_summary_counts(playlists: DataFrame) -> DataFrame:
    """``(n_playlists, n_entries)`` over distinct records."""
    return distinct_records(playlists, [F.size("tracks").alias("n_entries")]).agg(
        F.count(F.lit(1)).cast("long").alias("n_playlists"),
        F.coalesce(F.sum("n_entries"), F.lit(0)).cast("long").alias("n_entries"),
    )


def _valid_entries() -> Column:
    return F.filter("tracks", lambda t: t["track_uri"].isNotNull() & (t["track_uri"] != F.lit("")))


def record_profile(playlists: DataFrame) -> DataFrame:
    """One row per distinct record with an id, holding every value the
    statistics report ranks or counts.

    Finding exact copies needs the whole record, so this is the only step
    of the report that reads whole records; every section is computed from
    its narrow output.
    """
    valid = _valid_entries()
    return distinct_records(
        playlists,
        [
            F.col("name"),
            normalize_text(F.col("name")).alias("title"),
            normalize_text(F.col("description")).alias("description"),
            (F.col("description").isNotNull() & (F.trim(F.col("description")) != F.lit(""))).alias("has_desc"),
            F.col("num_edits"),
            utc_date(F.col("modified_at")).alias("modified_date"),
            F.col("num_tracks"),
            F.col("num_followers"),
            F.size("tracks").alias("n_entries"),
            F.transform(valid, lambda t: F.concat(t["track_name"], F.lit(" by "), t["artist_name"])).alias(
                "track_labels"
            ),
            F.transform(valid, lambda t: t["artist_name"]).alias("artist_names"),
        ],
    )


def _top_entries(profile: DataFrame, array_col: str, label: str, n: int) -> DataFrame:
    values = profile.select(F.explode(array_col).alias(label))
    return _top(values, label, label, n)


def dataset_statistics_report(playlists: DataFrame, n: int = TOP_N) -> DataFrame:
    """The summary counts and every top-``n`` ranking as ``(section, rank, label, count)``.

    Records are de-duplicated once into ``record_profile``, which is written
    as a table below the checkpoint folder; the rankings and record counts are computed from it, and
    only the distinct URI counts read the raw entries again (copies do not
    change a distinct count).
    """
    profile = write_table(record_profile(playlists), "record-profile")
    records = profile.agg(
        F.count(F.lit(1)).cast("long").alias("n_playlists"),
        F.coalesce(F.sum("n_entries"), F.lit(0)).cast("long").alias("n_entries"),
        F.count_if("has_desc").cast("long").alias("n_with_description"),
        F.count_distinct("name").cast("long").alias("n_titles"),
        F.count_distinct("title").cast("long").alias("n_normalized_titles"),
    )
    uris = playlists.where(has_id()).select(F.explode("tracks").alias("t")).agg(
        F.count_distinct(F.when(F.col("t.track_uri") != F.lit(""), F.col("t.track_uri"))).cast("long").alias("n_tracks"),
        F.count_distinct(F.when(F.col("t.album_uri") != F.lit(""), F.col("t.album_uri"))).cast("long").alias("n_albums"),
        F.count_distinct(F.when(F.col("t.artist_uri") != F.lit(""), F.col("t.artist_uri"))).cast("long").alias("n_artists"),
    )
    u = {c: uris.select(c).scalar() for c in ("n_tracks", "n_albums", "n_artists")}
    summary_values = [
        ("playlists", F.col("n_playlists")),
        ("entries", F.col("n_entries")),
        ("unique_tracks", u["n_tracks"]),
        ("unique_albums", u["n_albums"]),
        ("unique_artists", u["n_artists"]),
        ("unique_titles", F.col("n_titles")),
        ("unique_normalized_titles", F.col("n_normalized_titles")),
        ("with_description", F.col("n_with_description")),
    ]
    summary = records.select(
        F.explode(
            F.array(*[F.struct(F.lit(lbl).alias("label"), v.cast("long").alias("count")) for lbl, v in summary_values])
        ).alias("x")
    ).select(
        F.lit("summary").alias("section"),
        F.lit(None).cast("int").alias("rank"),
        F.col("x.label").alias("label"),
        F.col("x.count").alias("count"),
    )
    parts = [
        ("titles", _top(profile, "title", "title", n), None),
        ("tracks", _top_entries(profile, "track_labels", "label", n), None),
        ("artists", _top_entries(profile, "artist_names", "artist_name", n), None),
        ("edits", _top(profile, "num_edits", "num_edits", n), None),
        ("modified", _top(profile, "modified_date", "modified_date", n), "yyyy-MM-dd"),
        ("lengths", _top(profile, "num_tracks", "num_tracks", n), None),
        ("followers", _top(profile, "num_followers", "num_followers", n), None),
        ("descriptions", _top(profile, "description", "description", n), None),
    ]
    out = summary
    for section, frame, fmt in parts:
        col = frame.columns[1]
        label = F.date_format(F.col(col), fmt) if fmt else F.col(col).cast("string")
        out = out.unionByName(
            frame.select(F.lit(section).alias("section"), "rank", label.alias("label"), "count")
        )
    return out


def select_playlists(playlists: DataFrame, ids: DataFrame | None, lo: int | None, hi: int | None) -> DataFrame:
    """Every input row whose id is in ``ids(playlist_id)`` or in ``[lo, hi]``.

    Copies and repeated records are kept as they are.  Entries are counted
    before the join, so that no track list is shuffled.
    """
    n_entries = F.size("tracks").cast("int").alias("n_entries")
    keyed = playlists.where(has_id()).select("slice", resolved_id().alias("_id"), "name", "modified_at", n_entries)
    cond = F.lit(False)
    if lo is not None and hi is not None:
        cond = cond | F.col("_id").between(F.lit(lo), F.lit(hi))
    if ids is not None:
        listed = ids.select(F.col("playlist_id").alias("_id"), F.lit(True).alias("_listed")).distinct()
        keyed = keyed.join(listed, "_id", "left")
        cond = cond | F.coalesce(F.col("_listed"), F.lit(False))
    return keyed.where(cond).select(
        "slice",
        F.col("_id").alias("playlist_id"),
        "name",
        "modified_at",
        "n_entries",
    )


def _distinct_count(arr: Column) -> Column:
    return F.size(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def check_playlists(playlists: DataFrame) -> DataFrame:
    """Broken documented invariants, ``(slice, playlist_id, rule)`` per record.

    Rules are evaluated per row with array expressions; rows are then
    reduced to one per distinct record, so copies report once.
    """
    t = F.col("tracks")
    n = F.size(t)
    artists = _distinct_count(F.col("tracks.artist_uri"))
    albums = _distinct_count(F.col("tracks.album_uri"))
    duration_sum = F.aggregate(t, F.lit(0).cast("long"), lambda acc, x: acc + x["duration_ms"])
    bad_pos = F.exists(
        F.transform(t, lambda x, i: F.coalesce(x["pos"] != i, F.lit(True))), lambda b: b
    )
    bad_uri = F.exists(t, lambda x: x["track_uri"].isNull() | (x["track_uri"] == F.lit("")))

    def broken(cond: Column, rule: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(True)), F.lit(rule))

    rules = F.array_compact(
        F.array(
            F.when(F.col("_id").isNull(), F.lit("no_id")),
            broken(F.col("num_tracks") != n, "num_tracks"),
            broken(F.col("num_artists") != artists, "num_artists"),
            broken(F.col("num_albums") != albums, "num_albums"),
            broken(F.col("duration_ms") != duration_sum, "duration"),
            broken(bad_pos, "positions"),
            broken((n < F.lit(5)) | (n > F.lit(250)), "length"),
            broken(artists < F.lit(3), "few_artists"),
            broken(albums < F.lit(2), "few_albums"),
            broken(F.col("num_followers") < F.lit(1), "no_followers"),
            broken(bad_uri, "bad_uri"),
        )
    )
    keyed = with_record_key(playlists)
    per_record = (
        keyed.select("slice", "_id", "_rec", rules.alias("rules"))
        .groupBy("slice", "_id", "_rec")
        .agg(F.any_value("rules").alias("rules"))
    )
    versions = (
        per_record.where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.count(F.lit(1)).alias("_versions"))
    )
    flagged = per_record.join(versions, "_id", "left").select(
        "slice",
        "_id",
        F.when(
            F.coalesce(F.col("_versions"), F.lit(0)) > F.lit(1),
            F.concat(F.col("rules"), F.array(F.lit("repeated_id"))),
        )
        .otherwise(F.col("rules"))
        .alias("rules"),
    )
    return flagged.select("slice", F.col("_id").alias("playlist_id"), F.explode("rules").alias("rule"))


def slice_audit(playlists: DataFrame, slice_info: DataFrame) -> DataFrame:
    """Per slice file: rows, distinct records, rows without id, id kind, header."""
    keyed = with_record_key(playlists)
    per_slice = keyed.groupBy("slice").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("_rec").cast("long").alias("n_records"),
        F.count_if(F.col("_id").isNull()).cast("long").alias("n_no_id"),
        F.count_if(F.col("pid").isNotNull()).alias("_n_pid"),
        F.count_if(F.col("pid").isNull() & F.col("playlist_id").isNotNull()).alias("_n_plid"),
    )
    kind = (
        F.when((F.col("_n_pid") > 0) & (F.col("_n_plid") > 0), F.lit("mixed"))
        .when(F.col("_n_pid") > 0, F.lit("pid"))
        .when(F.col("_n_plid") > 0, F.lit("playlist_id"))
        .when(F.col("n_rows") > 0, F.lit("none"))
    )
    info = slice_info.select("slice", "version", F.lit(True).alias("_info"))
    return per_slice.join(info, "slice", "full").select(
        "slice",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("n_no_id", F.lit(0)).cast("long").alias("n_no_id"),
        kind.alias("id_kind"),
        F.coalesce("_info", F.lit(False)).alias("has_info"),
        "version",
    )


# ------------------------------------------------------- reference SQL ----

RECORDS_SQL = """
recs AS (SELECT DISTINCT * FROM playlists WHERE coalesce(pid, playlist_id) IS NOT NULL)
"""


# Unicode White_Space characters, as a regular-expression class for DuckDB.
_WHITE_SPACE_SQL = r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def _norm_sql(col: str) -> str:
    return (
        f"nullif(trim(regexp_replace(regexp_replace(lower({col}), '[!-/:-@\\[-`{{-~]', ' ', 'g'), "
        f"'{_WHITE_SPACE_SQL}', ' ', 'g')), '')"
    )


def _top_sql(value: str, label: str, source: str) -> str:
    return (
        "WITH "
        + RECORDS_SQL
        + f""", v AS (SELECT {value} AS val FROM {source})
SELECT rank::INTEGER AS rank, val AS {label}, count FROM (
  SELECT val, count(*)::BIGINT AS count, row_number() OVER (ORDER BY count(*) DESC, val) AS rank
  FROM v WHERE val IS NOT NULL GROUP BY val)
WHERE rank <= 20"""
    )


_ENTRIES_SQL = "(SELECT unnest(tracks) AS t FROM recs) e WHERE t.track_uri IS NOT NULL AND t.track_uri <> ''"

TOP_TITLES_SQL = _top_sql(_norm_sql("name"), "title", "recs")
TOP_TRACKS_SQL = _top_sql("t.track_name || ' by ' || t.artist_name", "label", _ENTRIES_SQL)
TOP_ARTISTS_SQL = _top_sql("t.artist_name", "artist_name", _ENTRIES_SQL)
EDITS_HISTOGRAM_SQL = _top_sql("num_edits", "num_edits", "recs")
MODIFIED_HISTOGRAM_SQL = _top_sql("make_date(1970, 1, 1) + (floor(modified_at / 86400))::INTEGER", "modified_date", "recs")
LENGTH_HISTOGRAM_SQL = _top_sql("num_tracks", "num_tracks", "recs")
FOLLOWERS_HISTOGRAM_SQL = _top_sql("num_followers", "num_followers", "recs")
TOP_DESCRIPTIONS_SQL = _top_sql(_norm_sql("description"), "description", "recs")

DATASET_SUMMARY_SQL = (
    "WITH "
    + RECORDS_SQL
    + f""", ent AS (SELECT unnest(tracks) AS t FROM recs)
SELECT (SELECT count(*) FROM recs)::BIGINT AS n_playlists,
  (SELECT coalesce(sum(len(tracks)), 0) FROM recs)::BIGINT AS n_entries,
  (SELECT count(DISTINCT nullif(t.track_uri, '')) FROM ent)::BIGINT AS n_tracks,
  (SELECT count(DISTINCT nullif(t.album_uri, '')) FROM ent)::BIGINT AS n_albums,
  (SELECT count(DISTINCT nullif(t.artist_uri, '')) FROM ent)::BIGINT AS n_artists,
  (SELECT count(DISTINCT name) FROM recs)::BIGINT AS n_titles,
  (SELECT count(DISTINCT {_norm_sql('name')}) FROM recs)::BIGINT AS n_normalized_titles,
  (SELECT count(*) FROM recs WHERE description IS NOT NULL AND trim(description) <> '')::BIGINT
    AS n_with_description,
  (SELECT coalesce(sum(len(tracks)), 0) FROM recs)::DOUBLE / (SELECT count(*) FROM recs) AS avg_length"""
)

SLICE_AUDIT_SQL = """
WITH per AS (
  SELECT slice, count(*)::BIGINT AS n_rows,
    count(*) FILTER (WHERE pid IS NULL AND playlist_id IS NULL)::BIGINT AS n_no_id,
    count(*) FILTER (WHERE pid IS NOT NULL) AS np,
    count(*) FILTER (WHERE pid IS NULL AND playlist_id IS NOT NULL) AS nl
  FROM playlists GROUP BY slice),
rc AS (SELECT slice, count(*)::BIGINT AS n_records FROM (SELECT DISTINCT * FROM playlists) GROUP BY slice)
SELECT coalesce(per.slice, si.slice) AS slice, coalesce(per.n_rows, 0) AS n_rows,
  coalesce(rc.n_records, 0) AS n_records, coalesce(per.n_no_id, 0) AS n_no_id,
  CASE WHEN per.slice IS NULL THEN NULL WHEN np > 0 AND nl > 0 THEN 'mixed' WHEN np > 0 THEN 'pid'
       WHEN nl > 0 THEN 'playlist_id' ELSE 'none' END AS id_kind,
  si.slice IS NOT NULL AS has_info, si.version
FROM per LEFT JOIN rc USING (slice) FULL JOIN slice_info si ON si.slice = per.slice"""
