"""Learned operators on held-out texts, and source mixing against its targets."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from cadenza.llm.language_id import fit_language_model, identify_languages
from cadenza.llm.mixing import mix_sources, mixed_documents, shard_quotas, share_targets
from cadenza.llm.toxicity import fit_ordinal, fit_toxicity_model, score_toxicity
from cadenza.llm.url_filter import UrlRule, calibrated_threshold, judge_urls
from corpus import ODD_TEXTS, invented_words, table


def test_languages_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = fit_language_model(docs.where("doc_id % 4 != 0"))
    held_out = docs.where("doc_id % 4 = 0")
    found = identify_languages(held_out, model).join(held_out.withColumnRenamed("doc_id", "id"), "id").collect()
    assert np.mean([row["lang_pred"] == row["lang"] for row in found]) > 0.95
    assert all(0 <= row["score"] <= 1 for row in found)


def test_unseen_words_are_scored_by_their_letters(spark):
    texts = ["baba bebe bibi bobo"] * 3 + ["zaza zeze zizi zozo"] * 3
    model = fit_language_model(table(spark, texts, langs=["b"] * 3 + ["z"] * 3))
    rows = identify_languages(table(spark, ["bubu", "zuzu", *ODD_TEXTS]), model).orderBy("id").collect()
    assert [row["lang_pred"] for row in rows[:2]] == ["b", "z"]
    assert [(row["lang_pred"], row["score"]) for row in (rows[2], rows[3], rows[6])] == [("und", 0.0)] * 3
    empty = fit_language_model(table(spark, []))
    assert identify_languages(table(spark, ["a b"]), empty).first()["lang_pred"] == "und"


def test_toxicity_of_held_out_texts(spark):
    draw, texts, grades = random.Random(5), [], []
    # Invented words stand for insults of two grades.
    for i in range(600):
        words, grade = invented_words(i, 60), draw.choice([0, 0, 1, 2])
        words[draw.randrange(60)] = {0: "calm", 1: "mildinsult", 2: "graveinsult"}[grade]
        texts.append(" ".join(words))
        grades.append(grade)
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, grades[i]) for i in range(400)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels)
    found = [row["severity"] for row in score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert np.mean([round(found[i]) == grades[i] for i in range(400, 600)]) > 0.97
    assert list(model.thresholds) == sorted(model.thresholds)
    odd = score_toxicity(table(spark, ODD_TEXTS), model).collect()
    assert len({row["severity"] for row in odd}) == 1
    one_grade = fit_toxicity_model(docs, labels.where("toxic = 0"))
    assert score_toxicity(docs, one_grade).first()["severity"] == 0


def test_ordinal_weights_follow_the_grades():
    grades = np.repeat([0, 1, 2], 50)
    weights, cuts = fit_ordinal(np.arange(150), grades.copy(), grades, 3)
    assert weights[0] < weights[1] < weights[2] and cuts[0] < cuts[1]


RULES = [UrlRule("allow", "com", "/"), UrlRule("block", "bad.com", "/ads/"), UrlRule("allow", "www.bad.com", "/ads/")]


def test_the_longest_rule_that_fits_decides(spark):
    urls = {
        "https://a.com/x?q": ("a.com", "/x", "com/", "allow"),
        "http://BAD.com/ads/1#f": ("bad.com", "/ads/1", "bad.com/ads/", "block"),
        "http://m.bad.com/ads/": ("m.bad.com", "/ads/", "bad.com/ads/", "block"),
        "http://www.bad.com/ads/2": ("www.bad.com", "/ads/2", "www.bad.com/ads/", "allow"),
        "http://verybad.com/ads/2": ("verybad.com", "/ads/2", "com/", "allow"),
        "http://a.com": ("a.com", "", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row, expected in zip(judge_urls(pages, RULES).orderBy("id").collect(), urls.values(), strict=True):
        assert (row["host"], row["path"], row["rule"]) == expected[:3]
        assert row["verdict"] == expected[3] if expected[3] else row["verdict"] in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_urls_without_a_rule_are_judged_by_their_characters(spark):
    good = [f"http://{word}.com/news/{i}" for i, word in enumerate(invented_words(1, 100))]
    bad = [f"http://bad.com/ads/win-cash-{i}" for i in range(100)]
    new = [f"http://{word}.org/news/7" for word in invented_words(2, 20)] + [f"http://x{i}.org/win-cash" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate([*good, *bad, *new])), "page_id long, url string")
    rows = judge_urls(pages, RULES).orderBy("id").collect()[200:]
    assert np.mean([row["verdict"] == ("allow" if i < 20 else "block") for i, row in enumerate(rows)]) > 0.9


def _plain_margin(url, allowed, blocked):
    """Log likelihood per character of both models, read from all texts anew."""
    total, marked = 0.0, f"^{url}$"
    tables = []
    for texts in (allowed, blocked):
        after, seen = Counter(), Counter()
        for text in (f"^{text}$" for text in texts):
            for end in range(1, len(text)):
                for start in range(max(0, end - 4), end + 1):
                    after[text[start : end + 1]] += 1
                    seen[text[start:end]] += 1
        tables.append((after, seen))
    for end in range(1, len(marked)):
        chances = []
        for after, seen in tables:
            chance = 1 / 96
            for start in range(end, max(-1, end - 5), -1):
                chance = (after[marked[start : end + 1]] + chance) / (seen[marked[start:end]] + 1)
            chances.append(chance)
        total += math.log(chances[0] / chances[1])
    return total / (len(marked) - 1)


def test_margins_match_a_plain_version(spark):
    good = [f"http://{word}.com/{i % 7}" for i, word in enumerate(invented_words(1, 40))]
    bad = [f"http://bad.com/ads/{word}" for word in invented_words(3, 30)] * 2
    new = ["http://new.org/ads", "", "é😀^$", "http://long.org/" + "ads/" * 20_000]
    pages = spark.createDataFrame(list(enumerate([*good, *bad, *new, None])), "page_id long, url string")
    rows = judge_urls(pages, RULES).orderBy("id").collect()
    assert len(rows) == 105 and rows[-1]["margin"] == rows[101]["margin"]
    for i, url in enumerate([*good, *bad, *new]):
        assert rows[i]["margin"] == pytest.approx(_plain_margin(url, good, bad), abs=1e-5)


def test_a_rare_blocked_word_counts_among_many_urls(spark):
    many = spark.range(30_000).selectExpr("id AS page_id", "concat('http://site', id % 997, '.com/page/', id) AS url")
    rare = [(-i, f"http://bad.com/ads/jackpot{i}") for i in range(1, 9)] + [(-100, "http://new.org/jackpot"), (-101, "http://new.org/page/3")]
    found = judge_urls(many.unionByName(spark.createDataFrame(rare, "page_id long, url string")), RULES).where("id <= -100")
    assert [row["verdict"] for row in found.orderBy("id").collect()] == ["allow", "block"]


def test_the_threshold_lies_between_both_kinds():
    steps = [{"step": step, "allow": allow, "block": block} for step, allow, block in ((9, 5, 0), (-20, 0, 4), (-11, 0, 1), (40, 5, 0))]
    # Halfway between -17.7 and 25 steps; then at the end of the gap that comes nearest to it.
    assert calibrated_threshold(steps) == pytest.approx(0.0365)
    assert calibrated_threshold([*steps, {"step": 5, "allow": 0, "block": 1}]) == pytest.approx(0.06)
    assert calibrated_threshold([]) == calibrated_threshold(steps[:1]) == 0


def test_targets_share_out_what_full_sources_cannot_take():
    assert share_targets([10, 100, 0, 90], [1, 1, 5, 2], 3) == pytest.approx([30, 170 / 3, 0, 340 / 3])
    assert share_targets([], [], 3) == []


def test_splitting_tree_keeps_all_quotas():
    counts = np.array([1000, 10, 0, 333])
    quotas = shard_quotas(counts, 7, 1)
    assert quotas.shape == (7, 4) and (quotas.sum(axis=0) == counts).all()
    assert quotas.sum(axis=1).max() - quotas.sum(axis=1).min() <= 3


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    texts = [" ".join(["w"] * draw.randint(1, 80)) for _ in range(900)] + ["", None]
    sources = [draw.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    docs = table(spark, texts, sources=sources)
    mix = mix_sources(docs, block_words=500, shard_words=4000)
    sizes, rows = mix.sizes.collect(), mix.rows.collect()
    assert sorted(row["id"] for row in sizes) == list(range(len(texts)))
    taken = {source: 0 for source in sources}
    for row in rows:
        taken[sources[row["id"]]] += row["size"]
    for row in sizes:
        assert abs(taken[sources[row["id"]]] - row["target"]) < 80
    assert max(np.unique([row["id"] for row in rows], return_counts=True)[1]) <= 3
    for shard in {row["shard"] for row in rows}:
        places = sorted(row["position"] for row in rows if row["shard"] == shard)
        assert places == list(range(1, len(places) + 1))
    again = mix_sources(docs.repartition(7), block_words=500, shard_words=4000).rows.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    repeated = mixed_documents(docs, block_words=500, shard_words=4000)
    assert repeated.columns == docs.columns and repeated.count() == len(rows)
    assert mix_sources(table(spark, [])).rows.count() == 0
