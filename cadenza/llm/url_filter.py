"""URL filtering by rules, and by character language models where no rule fits.

Two variable-order Markov models read URLs character by character: one has
counted the URLs that rules allow, the other those that rules block.  Each
predicts a character from the longest context it knows, smoothed by shorter
ones.  A URL without a rule is judged by the difference of its two log
likelihoods per character.

All contexts of all URLs with a rule are counted, and stay in tables.  A
character's likelihoods depend on the ``ORDER`` characters that end with it, so
they are worked out once for each such window and summed up for each URL.

The threshold is calibrated on every ``FOLDS``-th URL with a rule, judged by
models that have not counted it.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cadenza.sources.workspace import write_table

ORDER = 5
FOLDS = 5
#: Characters that a URL may hold, for the uniform guess below all contexts.
_ALPHABET = 96
#: Steps of the scale on which the threshold is calibrated.
_STEP = 0.01
#: Log likelihoods are summed as whole numbers, so that their order does not matter.
_UNITS = 1_000_000


class UrlRule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The part after ``://`` up to the path, query or fragment, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The part between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_fit(rules: list[UrlRule], host: Column, path: Column, value) -> Column:
    """``value`` of the longest rule that fits, as one expression."""
    longest_last = sorted(rules, key=lambda rule: (len(rule.name), rule.name))
    return reduce(
        lambda other, rule: F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path), F.lit(value(rule))
        ).otherwise(other),
        longest_last,
        F.lit(None).cast("string"),
    )


def url_windows(urls: DataFrame) -> DataFrame:
    """``urls`` with one row per character and its ``window``: up to ``ORDER`` characters that end with it.

    ``^`` and ``$`` mark the ends of a URL.
    """
    marked = F.split(F.concat(F.lit("^"), F.coalesce("url", F.lit("")), F.lit("$")), "")
    places = F.sequence(F.lit(1), F.size("marked") - 1)
    window = F.transform(places, lambda end: F.concat_ws("", *(F.get("marked", end - back) for back in reversed(range(ORDER)))))
    return urls.withColumn("marked", marked).withColumn("window", F.explode(window)).drop("marked", "url")


def _endings(windows: DataFrame, *columns: str) -> DataFrame:
    """Every ending of each window as ``gram``, with its ``length``."""
    lengths = F.explode(F.sequence(F.lit(1), F.length("window")))
    return windows.select("*", lengths.alias("length")).select(*columns, "length", F.expr("right(window, length)").alias("gram"))


def _summed(counts: DataFrame, by: Column) -> DataFrame:
    return counts.groupBy(by).agg(F.array(*(F.sum(F.col("counts")[i]) for i in range(4))).alias("counts"))


def _window_margins(windows: DataFrame) -> DataFrame:
    """``window``, ``margin`` and ``held_margin``: how much more likely its last character is in an allowed URL.

    ``windows`` has a row per character with the ``verdict`` of its URL's rule, if
    any, and whether that is ``held_out``, which ``held_margin`` has not counted.
    """
    rows = [(F.col("verdict") == verdict) & among for among in (F.lit(True), ~F.col("held_out")) for verdict in ("allow", "block")]
    # Weighted by the number of pages with that URL.
    counted = [F.sum(F.when(row, F.col("pages")).otherwise(0)) for row in rows]
    known = write_table(windows.groupBy("window").agg(F.array(*counted).alias("counts")), "url-windows")
    ruled = known.where(F.col("counts")[0] + F.col("counts")[1] > 0)
    after = write_table(_summed(_endings(ruled, "counts"), F.col("gram")), "url-contexts")
    context = F.expr("left(gram, length(gram) - 1)")
    seen = _summed(after, context.alias("context")).withColumnRenamed("counts", "seen")
    lookups = _endings(known, "window").join(after, "gram", "left").withColumn("context", context).join(seen, "context", "left")
    none = F.array(*[F.lit(0).cast("long")] * 4)
    steps = F.struct("length", F.coalesce("counts", none).alias("after"), F.coalesce("seen", none).alias("seen"))

    def longer(chances: Column, step: Column) -> Column:
        # A context counts for as much as it has been seen; the shorter one for one more.
        hits = F.zip_with(chances, step["after"], lambda chance, count: chance + count)
        return F.zip_with(hits, step["seen"], lambda hit, count: hit / (count + 1))

    guess = F.array(*[F.lit(1 / _ALPHABET)] * 4)
    chances = F.aggregate(F.array_sort(F.collect_list(steps)), guess, longer)
    found = lookups.groupBy("window").agg(chances.alias("chances"))
    margin, held = (F.round(F.log(F.col("chances")[i] / F.col("chances")[i + 1]) * _UNITS).cast("long") for i in (0, 2))
    return found.select("window", margin.alias("margin"), held.alias("held_margin"))


def calibrated_threshold(scale: list[Row]) -> float:
    """The margin from which on URLs are allowed, from ``step``, ``allow`` and ``block`` of held-out URLs.

    The share of allowed URLs below it and that of blocked URLs from it on are
    smallest together.  Of all such margins it is the one nearest to halfway between
    the means of both kinds.
    """
    scale = sorted(scale, key=lambda row: row["step"])
    allowed, blocked = (sum(row[verdict] for row in scale) for verdict in ("allow", "block"))
    if not allowed or not blocked:
        return 0.0
    halfway = sum((row["step"] + 0.5) * (row["allow"] / allowed + row["block"] / blocked) for row in scale) / 2
    ranges = [(scale[0]["step"], scale[0]["step"])]
    ranges += [(before["step"] + 1, row["step"]) for before, row in zip(scale, scale[1:])]
    ranges.append((scale[-1]["step"] + 1, scale[-1]["step"] + 1))
    wrong, choices = blocked * allowed, []
    for (first, last), row in zip(ranges, [*scale, None]):
        nearest = min(max(first, halfway), last)
        choices.append((wrong, abs(nearest - halfway), nearest))
        if row:
            wrong += row["allow"] * blocked - row["block"] * allowed
    return min(choices)[2] * _STEP


def url_margins(urls: DataFrame) -> tuple[DataFrame, float]:
    """``key`` and ``margin`` of every URL, and the margin from which on URLs are allowed.

    ``urls`` has one row per URL: ``key``, ``url``, the ``verdict`` of its rule, if
    any, and its number of ``pages``.  Without URLs of both verdicts nothing can be
    compared, and every URL is allowed.
    """
    windows = url_windows(urls.withColumn("held_out", F.pmod(F.xxhash64("url"), F.lit(FOLDS)) == 0))
    scores = write_table(_window_margins(windows), "url-window-margins")
    means = [(F.sum(name) / F.count("*") / _UNITS).alias(name) for name in ("margin", "held_margin")]
    margins = windows.join(scores, "window").groupBy("key", "verdict", "held_out").agg(*means)
    margins = write_table(margins, "url-margins")
    counts = [F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in ("allow", "block")]
    ruled = margins.agg(*counts).first()
    if not ruled["allow"] or not ruled["block"]:
        return margins.select("key", "margin"), -math.inf
    held_out = margins.where("held_out AND verdict IS NOT NULL")
    scale = held_out.groupBy(F.floor(F.col("held_margin") / _STEP).alias("step")).agg(*counts).collect()
    return margins.select("key", "margin"), calibrated_threshold(scale)


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict`` and ``margin`` of every URL.

    The longest fitting rule decides; ``rule`` and ``verdict`` are its name and
    verdict.  Where none fits, ``rule`` is null and the models decide from the
    whole URL: ``allow`` from the threshold on.  A null URL has an empty host
    and path and is read as an empty text.  Repeated rows are judged alike; an
    empty table gives an empty result; other columns are ignored.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    parts = urls.select("id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fits = (_first_fit(rules, F.col("host"), F.col("path"), value) for value in (lambda r: r.name, lambda r: r.verdict))
    judged = parts.withColumns(dict(zip(("rule", "verdict"), fits)))
    judged = judged.withColumn("key", F.unhex(F.md5(F.coalesce("url", F.lit("")).cast("binary"))))
    urls = judged.groupBy("key").agg(F.first("url").alias("url"), F.first("verdict").alias("verdict"), F.count("*").alias("pages"))
    margins, threshold = url_margins(urls)
    by_model = F.when(F.col("margin") >= threshold, "allow").otherwise("block")
    return judged.join(margins, "key").select(
        "id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "margin"
    )
