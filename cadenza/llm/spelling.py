"""Grouping of spelling variants: rare words one edit away from a frequent one.

1. Letters are hashed to a few symbols, so that many words share a reduced word.
2. Each reduced word makes every word that one edit can turn it into, itself
   included, over the few symbols instead of the whole alphabet.
3. Those that are reduced words of the vocabulary lead to candidates, since one
   edit of a word is one edit, or none, of its reduced word.
4. Candidates are verified on the words themselves.

Tables of words grow with the corpus and are small only as compressed files, so
all joins ask for a merge: a broadcast would hold a whole vocabulary in the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.sources.workspace import write_table

SYMBOLS = "abcdef"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lower-case letters, and the Latin-1 characters from À to ÿ.
_LETTERS = _LOWER + "".join(map(chr, range(0xC0, 0x100)))
_REDUCED = "".join(SYMBOLS[zlib.crc32(letter.encode()) % len(SYMBOLS)] for letter in _LETTERS)


def one_edit(word: str, symbols: str = SYMBOLS) -> set[str]:
    """``word`` and all words that one inserted, deleted or replaced symbol makes of it."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    shorter = {head + tail[1:] for head, tail in cuts if tail}
    replaced = {head + symbol + tail[1:] for head, tail in cuts if tail for symbol in symbols}
    return {word} | shorter | replaced | {head + symbol + tail for head, tail in cuts for symbol in symbols}


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Rows of a slice stay small in memory, however large the batch.
        for start in range(0, len(batch), 1_000):
            words = batch.column("reduced")[start : start + 1_000].to_pylist()
            near = [one_edit(word) for word in words]
            sides = [word for word, others in zip(words, near) for _ in others], [other for others in near for other in others]
            yield pa.record_batch([pa.array(side, pa.string()) for side in sides], names=["reduced", "near"])


def word_counts(docs: DataFrame, min_length: int, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of at least ``min_length`` letters occurs, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    written = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return written.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n``: every pair of different words one edit apart, in both orders."""
    words = vocabulary.select("word", "n", F.translate("word", _LETTERS, _REDUCED).alias("reduced"))
    words = write_table(words, "reduced-words")
    reduced = words.select("reduced").distinct()
    near = reduced.mapInArrow(_neighbourhoods, "reduced string, near string")
    near = write_table(near.join(reduced.toDF("near").hint("merge"), "near"), "near-reduced-words")
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("reduced").alias("near"))
    return (
        words.join(near.hint("merge"), "reduced")
        .join(others.hint("merge"), "near")
        .where(F.levenshtein("word", "other", 1) == 1)
        .select("word", "n", "other", "other_n")
    )


def _roots(forms: DataFrame, min_count: int, min_ratio: int) -> DataFrame:
    """``word`` and ``root``, the last of the forms that lead on from ``word``.

    Counts grow by ``min_ratio`` with each form, which bounds the way to a root;
    each round doubles the way that every word has gone.
    """
    roots = write_table(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    most, steps = forms.agg(F.max("form_n")).first()[0] or 0, 1
    while min_count * min_ratio ** (steps + 1) <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots, steps = write_table(roots, "spelling-roots"), 2 * steps
    return roots


def spelling_variants(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, min_ratio: int = 5, text_col: str = "text"
) -> DataFrame:
    """Group each rare word with the frequent one that it is probably a variant of.

    Words are runs of letters in all texts, at least ``min_length`` long and found
    ``min_count`` times or more.  Returns ``word``, ``form`` (the most frequent word
    one edit away, if found ``min_ratio`` times as often; equals go by code points),
    ``root`` (the last of the forms that follow, or the word itself), ``n``,
    ``n_near`` (words one edit away) and ``form_n``.

    Null and empty texts have no words.  Repeated rows count each time.  An empty
    table gives an empty result; other columns are ignored.
    """
    counts = word_counts(docs, min_length, text_col)
    vocabulary = write_table(counts.where(F.col("n") >= min_count), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other")))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= min_ratio * F.col("n")
    form, form_n = F.when(frequent, F.col("best.other")), F.when(frequent, -F.col("best.less"))
    near = write_table(near.select("word", "n_near", form.alias("form"), form_n.alias("form_n")), "spelling-forms")
    roots = _roots(near.where("form IS NOT NULL"), min_count, min_ratio)
    return (
        vocabulary.join(near.hint("merge"), "word", "left")
        .join(roots.hint("merge"), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
