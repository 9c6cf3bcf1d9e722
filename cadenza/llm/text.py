"""Column expressions on whole texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space and the control characters from tab to carriage return.
SEPARATORS = r"[\x20\x09-\x0D]+"
SEPARATOR_CHARS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of ``text`` in order: maximal runs without separators; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def single_spaced(text: Column) -> Column:
    """``text`` with every run of separators replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SEPARATORS, " ")


def without_separators(text: Column) -> Column:
    return F.translate(text, SEPARATOR_CHARS, "")


def window_hashes(word_list: Column, size: int) -> Column:
    """A 64-bit hash of each run of ``size`` consecutive words, in order.

    Empty when there are fewer words.  ``word_list`` must be a stored column,
    not an expression, since it is read once per window.
    """
    count = F.size(word_list)
    return F.when(
        count >= size,
        F.transform(
            F.sequence(F.lit(1), count - F.lit(size - 1)),
            lambda first: F.xxhash64(F.slice(word_list, first, F.lit(size))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
