"""Exact copies and quality metrics against plain-Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cadenza.llm.exact_dedup import exact_copies
from cadenza.llm.quality_rules import Rule, judge_quality
from corpus import ODD_TEXTS, invented_words, sentences, table

TEXTS = [
    *ODD_TEXTS,
    "one  two\nthree",
    "one two three",
    " one two three",
    *("\n".join(sentences(seed, 6)) for seed in (1, 2, 1)),
    " ".join(invented_words(3, 40) * 2 + invented_words(4, 60)),
    "a b c d e f a b c d e a b c d e",
    "x\nx\n x\nx\n\n\ny",
    "# | $ * & % < > <b>bold</b> and more words to reach ten in all",
]


def _copies(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (ids[0], len(ids), doc_id == ids[0], hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }


def _found(df):
    return {r["id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in df.collect()}


def test_exact_copies_match_plain_python(spark):
    assert _found(exact_copies(table(spark, TEXTS))) == _copies(TEXTS)


def test_texts_with_the_same_hash_are_told_apart_by_their_bytes(spark):
    found = exact_copies(table(spark, TEXTS), hash_fn=lambda text: F.substring(F.md5(text), 1, 1))
    assert _found(found) == _copies(TEXTS)


def test_exact_copies_of_an_empty_table_and_of_rows_without_id(spark):
    assert exact_copies(table(spark, [])).count() == 0
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    kept = {(r["id"], r["keep_id"], r["kept"]) for r in exact_copies(docs).collect()}
    assert (3, 3, True) in kept and (None, None, True) in kept


def _metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_metrics_match_plain_python(spark):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = {row["id"]: tuple(row[name] for name in names) for row in judge_quality(table(spark, TEXTS)).collect()}
    assert found == {i: _metrics(text) for i, text in enumerate(TEXTS)}


def test_rules_name_what_a_text_breaks(spark):
    rules = (Rule("signs", "symbols_per_word", high=0.5), Rule("long", "n_words", high=20, min_words=5))
    texts = ["a b c d e f g h i j", "# # # # # # # # # j", " ".join(invented_words(5, 30))]
    rows = judge_quality(table(spark, texts), rules).orderBy("id").collect()
    assert [row["failed"] for row in rows] == [[], ["repeats_itself", "signs"], ["long"]]
    assert [row["kept"] for row in rows] == [True, False, False]


def test_quality_runs_without_python_or_shuffle(spark):
    plan = judge_quality(table(spark, TEXTS).repartition(2))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1
