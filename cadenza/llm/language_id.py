"""Language identification by known words, with a back-off to character n-grams.

The model holds, for every language, log frequencies of words and of character
n-grams.  A word seen in training is scored by its own frequencies.  For an
unseen word the longest n-grams that any language knows decide: of length 5
first, then 4, down to single letters.  A text's score for a language is the
sum over its words.

The model is fitted on a sample of labelled texts, of bounded size for each
language, so it fits every executor.  All texts are then scored whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_GRAM = 5
_WORD = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies, one row for each word or n-gram and one column for each language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    log_frequencies: np.ndarray

    def _longest_known_grams(self, word: str) -> list[int]:
        marked = f"^{word}$"
        for length in range(LONGEST_GRAM, 0, -1):
            grams = (marked[i : i + length] for i in range(len(marked) - length + 1))
            known = [self.grams[gram] for gram in grams if gram in self.grams]
            if known:
                return known
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language of a whole text and its share of the probability."""
        counts = Counter(_WORD.findall(text.lower())) if text else None
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        rows: list[int] = []
        weights: list[float] = []
        for word, count in counts.items():
            row = self.words.get(word)
            if row is not None:
                rows.append(row)
                weights.append(count)
            elif known := self._longest_known_grams(word):
                rows += known
                weights += [count / len(known)] * len(known)
        scores = np.array(weights, dtype=np.float64) @ self.log_frequencies[np.array(rows, dtype=np.int64)]
        chances = np.exp(scores - scores.max())
        best = int(scores.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def _grams(word: Column) -> Column:
    """All n-grams of a word between its marks, shortest first."""
    marked = F.concat(F.lit("^"), word, F.lit("$"))
    starts = F.sequence(F.lit(1), F.length(marked))

    def of_length(length: int) -> Column:
        cut = F.transform(starts, lambda start: marked.substr(start, F.lit(length)))
        return F.filter(cut, lambda gram: F.length(gram) == length)

    return F.concat(*(of_length(length) for length in range(1, LONGEST_GRAM + 1)))


def fit_language_model(
    labelled: DataFrame, max_texts: int = 2_000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Count words and n-grams in ``max_texts`` texts or so of each language.

    The texts are chosen by a hash of their ids, so a rerun chooses the same.
    Rows without text or language teach nothing; without any rows the model
    knows no language.  Words and n-grams that occur once carry no weight.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {row[0]: row[1] for row in usable.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, max_texts / sizes[lang]))))
    chosen = usable.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < shares[F.col(lang_col)] * 1_000_000)
    letters = F.regexp_extract_all(F.lower(text_col), F.lit(r"(\p{L}+)"), 1)
    names = [f"language_{i}" for i in range(len(languages))]
    words = (
        chosen.select(F.col(lang_col).alias("lang"), F.explode(letters).alias("word"))
        .groupBy("word")
        .agg(*(F.count_if(F.col("lang") == lang).alias(name) for name, lang in zip(names, languages)))
        .where(sum(F.col(name) for name in names) > 1)
    )
    as_keys = F.transform(_grams(F.col("word")), lambda gram: F.struct(F.lit(False).alias("whole"), gram.alias("key")))
    whole_word = F.array(F.struct(F.lit(True).alias("whole"), F.col("word").alias("key")))
    counted = (
        words.select(F.explode(F.concat(whole_word, as_keys)).alias("part"), *names)
        .groupBy("part.whole", "part.key")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    whole = counted["whole"].to_numpy()
    counts = np.column_stack([counted[name].to_numpy() for name in names]).astype(np.float64)
    totals, smoothing = counts[whole].sum(axis=0), np.where(whole, whole.sum(), (~whole).sum())[:, None] * 0.5
    rows: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for row, (is_word, key) in enumerate(zip(whole.tolist(), counted["key"].to_pylist())):
        rows[is_word][key] = row
    frequencies = np.log((counts + 0.5) / (totals + smoothing + 1)).astype(np.float32)
    return LanguageModel(languages, rows[True], rows[False], frequencies)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    A null text, or one without letters, is ``und`` with score 0.  Equal
    scores go to the language that comes first by name.  Repeated rows get the
    same answer; an empty table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    types = pa.schema({"id": pa.int64(), "lang_pred": pa.string(), "score": pa.float64()})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found])]
            yield pa.record_batch([columns[0], columns[1], columns[2].cast(pa.float64())], schema=types)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("content"))
    return texts.mapInArrow(predict, "id long, lang_pred string, score double")
