"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation, the characters of Python's string.punctuation:
# !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION_CLASS = r"[!-/:-@\[-`{-~]"
# Any Unicode white space, including no-break and ideographic spaces.
WHITESPACE_RUN = r"[\p{IsWhite_Space}]+"
# Scale of the fixed-point score terms: 9 decimals.
SCORE_SCALE = 1_000_000_000


def resolved_id(pid: str = "pid", playlist_id: str = "playlist_id") -> Column:
    """The playlist id of a record: ``pid`` if present, else ``playlist_id``."""
    return F.coalesce(F.col(pid), F.col(playlist_id))


def is_valid_uri(c: Column) -> Column:
    """A track URI counts when it is neither null nor empty."""
    return c.isNotNull() & (c != F.lit(""))


def valid_uris(uris: Column) -> Column:
    """The non-null, non-empty elements of an array of URIs, in order."""
    return F.filter(uris, lambda u: u.isNotNull() & (u != F.lit("")))


def distinct_valid_uris(uris: Column) -> Column:
    """Distinct valid URIs of an array, first occurrence order; never null."""
    return F.coalesce(F.array_distinct(valid_uris(uris)), F.array().cast("array<string>"))


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def normalize_text(c: Column) -> Column:
    """Lower-case, ASCII punctuation to spaces, white-space runs to one, trim.

    Returns null when nothing is left, so that empty results drop out of
    counts and groupings.
    """
    s = F.lower(c)
    s = F.regexp_replace(s, ASCII_PUNCTUATION_CLASS, " ")
    s = F.regexp_replace(s, WHITESPACE_RUN, " ")
    s = F.trim(s)
    return F.when(s != F.lit(""), s)


def fixed_point(x: Column) -> Column:
    """A score term rounded to 9 decimals as an exact 64-bit integer.

    Summing these integers gives the same total in any order, so rankings
    do not depend on partitioning.
    """
    return F.floor(x * F.lit(float(SCORE_SCALE)) + F.lit(0.5)).cast("long")


def from_fixed_point(x: Column) -> Column:
    """Back from the integer form to a double for display."""
    return x.cast("double") / F.lit(float(SCORE_SCALE))


def slice_start(slice_name: Column) -> Column:
    """First playlist id of a slice file name ``slice.<first>-<last>.json``."""
    return F.regexp_extract(slice_name, r"slice\.(\d+)-", 1).try_cast("long")


def md5_sample_key(seed: int, track: Column, playlist_id: Column) -> Column:
    """Lower-case hex md5 of ``'<seed>:<track>:<playlist id>'``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), track, playlist_id.cast("string")))
