"""Document quality rules as one Spark projection.

``RULES`` is a table of metrics with the range each must lie in.
``failed_rules`` compiles such a table into a single column expression, so
the rules run inside the scan without user functions and without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import window_hashes, without_separators, words

#: Characters that mark up, script or table debris has in plenty.
SYMBOLS = "#*$%&|<>"
#: Length in words of the windows in which repetition is sought.
WINDOW = 5
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with was on are by this from "
    "der die das und ist nicht mit von den ein zu für auf "
    "le la les de des et est un une dans pour que qui "
    "el los las en y una por con del se no"
).split()


class Rule(NamedTuple):
    """``metric`` must lie between ``low`` and ``high``, where given, in texts of ``min_words`` or more."""

    name: str
    metric: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


#: Hard limits, of which each fails a document at once.
BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeats_itself", "repeat_word_pct", high=20),
)
#: Limits on the ratios of a text that has passed the hard limits.
RULES = (
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.02, min_words=50),
    Rule("repeated_lines", "dup_line_ratio", high=0.3),
)


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a row of metrics breaks, as one array expression."""
    checks = []
    for rule in rules:
        metric = F.col(rule.metric)
        broken = F.lit(False)
        if rule.low is not None:
            broken = broken | (metric < rule.low)
        if rule.high is not None:
            broken = broken | (metric > rule.high)
        checks.append(F.when(broken & (F.col("n_words") >= rule.min_words), F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def text_metrics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and ratios of every whole text, one row per input row.

    ``n_repeat_words`` counts the words covered by five-word windows that
    occur twice or more.  The windows are sorted by hash so that equal ones
    are neighbours, and their positions are merged in order, which takes
    n log n steps in a text of any length.
    """
    text = F.coalesce(F.col("content"), F.lit(""))
    lines = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content")).select(
        "id",
        words(F.col("content")).alias("word_list"),
        F.filter(F.split(text, "\n"), lambda line: without_separators(line) != "").alias("lines"),
        F.length(without_separators(text)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    counted = lines.select(
        "id",
        F.size("word_list").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("word_list", lambda word: F.lower(word).isin(STOP_WORDS))).alias("n_stop_words"),
        window_hashes(F.col("word_list"), WINDOW).alias("windows"),
    )
    # Most texts repeat no window; only the others are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda digest, place: F.struct(digest.alias("digest"), place.alias("place")))
    ordered = counted.withColumn("windows", F.when(repeats, F.sort_array(placed)))

    def same(place: Column, digest: Column) -> Column:
        return F.coalesce(F.get("windows", place)["digest"] == digest, F.lit(False))

    found_again = F.filter(
        "windows", lambda window, i: same(i - 1, window["digest"]) | same(i + 1, window["digest"])
    )
    covered = F.aggregate(
        F.sort_array(F.transform(found_again, lambda window: window["place"])),
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda seen, place: F.struct(
            (seen["total"] + F.lit(WINDOW) - F.greatest(seen["end"] - place, F.lit(0))).alias("total"),
            (place + WINDOW).alias("end"),
        ),
        lambda seen: seen["total"],
    )
    measured = ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return measured.select(
        "*",
        F.coalesce(F.try_divide(100 * F.col("n_repeat_words"), F.col("n_words")), F.lit(0.0)).alias("repeat_word_pct"),
        ratio("word_chars", "n_words").alias("mean_word_chars"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
    )


def judge_quality(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    base_rules: tuple[Rule, ...] = BASE_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Metrics, broken rules and verdict of every document.

    Returns the columns of ``text_metrics`` with ``base_failed``, ``failed``
    (names of all broken rules) and ``kept``.  A null or empty text has no
    words and fails the length rule; repeated rows are judged alike; an empty
    table gives an empty result.  Other columns are ignored.
    """
    measured = text_metrics(docs, id_col, text_col)
    judged = measured.withColumns({"base": failed_rules(base_rules), "other": failed_rules(rules)})
    return judged.select(
        *measured.columns,
        (F.size("base") > 0).alias("base_failed"),
        F.concat("base", "other").alias("failed"),
        (F.size("base") + F.size("other") == 0).alias("kept"),
    )
