"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from cadenza.llm.spelling import one_edit, spelling_variants
from corpus import ODD_TEXTS, invented_words, table


def test_a_word_makes_all_words_one_edit_away():
    assert one_edit("ab", "ab") == {"ab", "a", "b", "bb", "aa", "aab", "bab", "abb", "aba"}
    assert one_edit("", "ab") == {"", "a", "b"}


def _one_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def _expected(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = (run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in Counter(runs).items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if _one_apart(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    forms = {word: other for word, other in best.items() if counts[other] >= 5 * counts[word]}
    rows = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows[word] = (forms.get(word), root, n, len(near[word]), counts.get(forms.get(word)))
    return rows


def test_variants_match_a_comparison_of_all_words(spark):
    draw, texts = random.Random(8), list(ODD_TEXTS)
    for word in [word + "éà" for word in invented_words(12, 60)]:
        # Made-up typing errors of typing errors, each several times rarer than the word before.
        for times in (700, 130, 25, 5):
            texts += [f"{word} {word.capitalize()}, " * (times // 2) + word]
            place = draw.randrange(len(word))
            word = word[:place] + draw.choice(["", "k", "ñ", word[place] + "q"]) + word[place + 1 :]
    expected = _expected(texts)
    assert sum(root != form for form, root, *_ in expected.values() if form) > 20
    found = {row["word"]: tuple(row)[1:] for row in spelling_variants(table(spark, texts)).collect()}
    assert found == expected


def test_no_words_give_no_rows(spark):
    assert spelling_variants(table(spark, [])).count() == 0
    assert spelling_variants(table(spark, [None, "", "short a b c"])).count() == 0


def test_no_vocabulary_is_broadcast(spark):
    docs = spark.createDataFrame([("letter lettre letters " * 5,)], "text string")
    found = spelling_variants(docs)
    assert found.count() == 3
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
