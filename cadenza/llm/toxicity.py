"""Toxicity grades by cumulative-link ordinal regression.

Labels are ordered grades, 0 for harmless.  One weight per word is shared by
all grades, and ordered thresholds part the weighted sum into them:
``P(grade > k) = sigmoid(score - threshold[k])``.  The features of a text are
the distinct words it holds.  An L1 penalty leaves weights on the few words
that tell grades apart, so long texts gather no noise and a model is small.

The model is fitted on a bounded sample of labelled texts; all texts are
scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import broadcast_up_to
from cadenza.sources.workspace import write_table

#: Texts of this expected severity or more are rejected.
REJECTED_FROM = 0.5
_WORD = re.compile(r"[^\W\d_]+")
_WORD_JAVA = r"(\p{L}+)"


class ToxicityModel(NamedTuple):
    """Word weights and the thresholds between neighbouring grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def severity(self, text: str | None) -> float:
        """The expected grade of a whole text: the sum of the chances to exceed each grade."""
        found = self.weights.keys() & set(_WORD.findall(text.lower())) if text else ()
        score = sum(self.weights[word] for word in sorted(found))
        return float((1 / (1 + np.exp(self.thresholds - score))).sum())


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_columns: int, penalty: float = 3e-4, steps: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for 0/1 features, by accelerated proximal gradient descent.

    Feature ``columns[i]`` is present in row ``rows[i]``.  The loss is the mean
    log loss of the questions "is the grade above k", which share the weights.
    """
    n, cuts = len(grades), np.arange(grades.max())
    above = (grades[:, None] > cuts).astype(float)
    shares = above.mean(axis=0).clip(1e-6, 1 - 1e-6)
    weights, thresholds = np.zeros(n_columns), np.log((1 - shares) / shares)
    # Frequent words get shorter steps, as each moves more rows.
    in_rows = np.bincount(columns, minlength=n_columns)
    row_sizes = np.bincount(rows, minlength=n)
    reach = np.bincount(columns, weights=row_sizes[rows], minlength=n_columns)
    step = 4 * n / np.maximum(reach + in_rows, 1) / max(1, len(cuts))
    ahead, ahead_cuts, speed = weights, thresholds, 1.0
    for _ in range(steps):
        score = np.bincount(rows, weights=ahead[columns], minlength=n)
        error = 1 / (1 + np.exp(ahead_cuts - score[:, None])) - above
        slope = np.bincount(columns, weights=error.sum(axis=1)[rows], minlength=n_columns) / n
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        new_cuts = np.sort(ahead_cuts + 2 * error.mean(axis=0))
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        pull = (speed - 1) / faster
        ahead, ahead_cuts = new + pull * (new - weights), np.sort(new_cuts + pull * (new_cuts - thresholds))
        weights, thresholds, speed = new, new_cuts, faster
    return weights, thresholds


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 8_000,
    min_texts: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "toxic",
) -> ToxicityModel:
    """Fit word weights on about ``max_texts`` labelled texts, chosen by a hash of their ids.

    Words in fewer than ``min_texts`` of them are left out.  Without at least
    two grades there is nothing to learn, and every text gets severity 0.
    """
    graded = labels.where(F.col(grade_col).isNotNull() & F.col(id_col).isNotNull())
    share = min(1.0, max_texts / max(1, graded.count()))
    chosen = graded.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    chosen = write_table(chosen.select(F.col(id_col).alias("id"), F.col(grade_col).alias("grade")), "graded-sample")
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("content")).where("content IS NOT NULL")
    found = F.array_distinct(F.regexp_extract_all("content", F.lit(_WORD_JAVA), 1))
    sample = write_table(texts.join(broadcast_up_to(chosen), "id").select("id", "grade", found.alias("found")), "graded-texts")
    word_rows = sample.select("id", F.explode("found").alias("word"))
    usual = word_rows.groupBy("word").count().where(F.col("count") >= min_texts).select("word")
    present = word_rows.join(usual, "word").toArrow()
    grades = sample.select("id", "grade").dropDuplicates(["id"]).orderBy("id").toArrow()
    levels = grades["grade"].to_numpy().astype(int)
    if not len(levels) or levels.max() < 1 or levels.min() == levels.max():
        return ToxicityModel({}, np.empty(0))
    vocabulary = present["word"].combine_chunks().dictionary_encode()
    rows = np.searchsorted(grades["id"].to_numpy(), present["id"].to_numpy())
    weights, thresholds = fit_ordinal(rows, vocabulary.indices.to_numpy(), levels, len(vocabulary.dictionary))
    kept = {word: float(weight) for word, weight in zip(vocabulary.dictionary.to_pylist(), weights) if weight}
    return ToxicityModel(kept, thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", to: str = "severity") -> DataFrame:
    """``docs`` with the expected grade of each whole text in column ``to``, which is replaced if it exists.

    A null or empty text holds no word and gets the model's lowest severity.
    Repeated rows get equal scores; an empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def severity(texts):
        return texts.map(model.severity, na_action=None).astype(float)

    return docs.withColumn(to, severity(F.col(text_col)))
