"""Near-duplicates, repeated passages and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import near_dedup
from cadenza.llm.components import component_ids
from cadenza.llm.line_dedup import common_blocks, longest_order, remove_repeated_lines
from cadenza.llm.near_dedup import _waiting, near_duplicates
from corpus import ODD_TEXTS, invented_words, sentences, table


def _smallest_reachable(ids, links):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


def _groups(texts, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    return sets, _smallest_reachable(range(len(sets)), links)


def _edited(words, draw, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_match_brute_force(spark):
    draw, texts = random.Random(7), list(ODD_TEXTS[:6])
    for family in range(12):
        original = invented_words(100 + family, draw.randint(8, 400))
        copies = [_edited(original, draw, draw.randint(0, max(1, len(original) // 60))) for _ in range(12)]
        texts += [*copies, " ".join(original), " ".join(original).upper()]
    draw.shuffle(texts)
    sets, groups = _groups(texts, 85)
    rows = near_duplicates(table(spark, texts), 85).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), groups[i], groups[i] == i) for i in range(len(texts))
    }


def test_copies_that_only_resemble_their_original_are_all_found(spark):
    draw, original = random.Random(3), invented_words(9, 300)
    # Each copy is about 0.87 like the original, and less than 0.8 like the others.
    texts = [_edited(original, draw, 4) for _ in range(60)]
    texts.insert(30, " ".join(original))
    assert [r["component_id"] for r in near_duplicates(table(spark, texts), 85).collect()] == [0] * 61


def test_form_letters_with_free_text_match_brute_force(spark):
    draw, form = random.Random(5), invented_words(21, 304)
    # Made-up letters: those with much text of their own are linked only with those that have little.
    texts = [" ".join([*form, *invented_words(1000 + i, draw.randint(0, 90))]) for i in range(400)]
    sets, groups = _groups(texts, 85)
    rows = near_duplicates(table(spark, texts), 85).collect()
    assert {r["id"]: r["component_id"] for r in rows} == groups


def test_pairs_of_a_large_family_grow_with_its_size_only(spark, monkeypatch):
    draw, original, compared = random.Random(8), invented_words(33, 150), []
    # Made-up copies with 0 to 6 edits: many are no links of each other, and some of none at all.
    texts = [_edited(original, draw, draw.randint(0, 6)) for _ in range(500)]
    confirmed = near_dedup._confirmed
    monkeypatch.setattr(near_dedup, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    rows = near_duplicates(table(spark, texts), 85).collect()
    _, groups = _groups(texts, 85)
    assert sum(row["component_id"] == groups[row["id"]] for row in rows) >= 0.99 * len(texts)
    assert sum(compared) <= near_dedup.BANDS * len(texts)


def test_near_duplicates_of_an_empty_table_and_of_rows_without_id(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert len(rows) == 3 and all(row["kept"] for row in rows if row["id"] == 1 or row["n_shingles"] == 0)


def test_components_of_a_chain_a_star_and_a_ring(spark):
    chain = [(i, i + 1) for i in range(100, 130)]
    links = [*chain, *((7, i) for i in range(8, 40)), (50, 51), (51, 52), (52, 50), (60, 60)]
    found = {r["id"]: r["component_id"] for r in component_ids(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    expected = _smallest_reachable({x for link in links for x in link}, links)
    assert found == {i: least for i, least in expected.items() if i != least}


PASSAGE = sentences(77, 7)


def _texts(docs):
    return {r["doc_id"]: (r["text"], r["words_removed"]) for r in remove_repeated_lines(docs).collect()}


def test_passages_stay_in_the_first_document_only(spark):
    own = [" ".join(sentences(seed, 8)) for seed in range(6)]
    inside = " ".join(PASSAGE)
    texts = [own[0], own[1] + " " + inside, inside + "\n" + own[2], own[3] + "\n" + inside + " " + own[4], own[5]]
    found = _texts(table(spark, texts))
    assert [found[i][1] for i in range(5)] == [0, 0, 70, 70, 0]
    assert [found[i][0] for i in (0, 1, 4)] == [texts[i] for i in (0, 1, 4)]
    assert found[2][0] == own[2] and found[3][0] == own[3] + "\n" + own[4]


def test_copies_become_empty_and_short_common_lines_stay(spark):
    common = PASSAGE[0]
    first = "\n".join([*sentences(1, 5), common])
    texts = [first, first, "\n".join([common, *sentences(2, 5)]), *ODD_TEXTS[:6]]
    found = _texts(table(spark, texts))
    assert found[0][0] == first and found[1] == ("", 60) and found[2][0] == texts[2]
    assert [found[i][0] for i in range(3, 9)] == ODD_TEXTS[:6]
    assert remove_repeated_lines(table(spark, [])).count() == 0


def test_passages_inside_sentences_and_beside_edits_are_found(spark):
    long = invented_words(31, 400)
    cases = []
    for i in range(40):
        # Made-up texts without any sentence end, with 50 words of the first one at a place of their own.
        own, start = invented_words(500 + i, 60), 7 * i
        cases.append((own[:30], long[start : start + 50], own[30:]))
    edited = [*long[:60], "edited", *long[61:120]]
    texts = [" ".join(long), *(" ".join([*a, *b, *c]) for a, b, c in cases), " ".join(edited)]
    found = _texts(table(spark, texts))
    assert found[0] == (texts[0], 0) and found[41] == ("edited ", 119)
    for i, (before, passage, after) in enumerate(cases, 1):
        text, removed = found[i]
        # A neighbouring word may happen to be the same in both texts.
        assert 50 <= removed <= 52 and len(text.split()) == 110 - removed


def aligned(later, earlier, counts, min_words):
    """Places of the lines that are found when each line is a word said as often as it has words."""
    size = dict(zip(later, counts))
    sides = [np.repeat(np.array(side, np.uint32), [size.get(line, 1) for line in side]) for side in (later, earlier)]
    # Words are told apart, or a line would also repeat itself.
    sides = [side * 1_000 + np.concatenate([np.arange(n) for n in np.unique(np.cumsum(np.diff(side, prepend=side[0]) != 0), return_counts=True)[1]]) for side in sides]
    places = {place for first, end in common_blocks(*(side.astype(np.uint32) for side in sides), min_words) for place in range(first, end)}
    return np.unique(np.repeat(np.arange(len(later)), counts)[sorted(places)]).tolist()


def test_moved_and_repeated_blocks_are_aligned():
    earlier = [1, 2, 3, 4, 5, 6]
    assert aligned([5, 6, 9, 1, 2, 3], earlier, [25] * 6, 20) == [0, 1, 3, 4, 5]
    assert aligned([1, 2, 8, 1, 2], earlier, [25] * 5, 20) == [0, 1, 3, 4]
    assert aligned([1, 8, 3, 9], earlier, [10] * 4, 20) == []


def test_texts_of_one_repeated_word_or_line_are_aligned_whole():
    short, long = np.ones(600, np.uint32), np.ones(20_000, np.uint32)
    lines = np.tile(np.arange(45, dtype=np.uint32), 300)
    for later, earlier in ((long, short), (short, long), (lines, lines[:100]), (lines[7:], lines)):
        gone = np.zeros(len(later), bool)
        for first, end in common_blocks(later, earlier, 30):
            gone[first:end] = True
        assert gone.all()


def test_the_longest_common_order_is_found():
    draw = random.Random(6)
    for _ in range(200):
        places = draw.sample(range(30), draw.randint(0, 9))
        found = longest_order(list(enumerate(places)))
        assert found == sorted(found) and [p for _, p in found] == sorted(p for _, p in found)
        longest = [0] * (len(places) + 1)
        for i, place in enumerate(places):
            longest[i] = 1 + max((longest[j] for j in range(i) if places[j] < place), default=0)
        assert len(found) == max(longest)


def _stretches(text, size):
    words = text.split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_no_stretch_of_fifty_words_is_left_and_nothing_else_goes(spark):
    draw = random.Random(12)
    passages = [invented_words(700 + i, draw.randint(50, 200)) for i in range(15)]
    texts = []
    for i in range(120):
        # Made-up texts of their own words and parts of passages, in any order and sometimes twice.
        parts = [invented_words(2_000 + 10 * i + j, draw.randint(5, 60)) for j in range(3)]
        for passage in draw.choices(passages, k=draw.randint(0, 3)):
            start = draw.randint(0, len(passage) - 50)
            parts.insert(draw.randint(0, len(parts)), passage[start : draw.randint(start + 50, len(passage))])
        texts.append(" ".join(word for part in parts for word in part))
    found, earlier, short = _texts(table(spark, texts)), set(), set()
    for i, text in enumerate(texts):
        left, removed = found[i]
        assert not _stretches(left, 50) & earlier
        repeated = {place + j for place in range(len(text.split()) - 29) if tuple(text.split()[place : place + 30]) in short for j in range(30)}
        assert removed <= len(repeated) and len(left.split()) == len(text.split()) - removed
        earlier |= _stretches(text, 50)
        short |= _stretches(text, 30)


def test_texts_that_share_an_id_and_rows_without_one(spark):
    copied, own = " ".join(invented_words(41, 100)), " ".join(invented_words(42, 100))
    rows = [(1, copied), (2, copied), (2, own), (2, own), (None, copied), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit(1)).withColumn("blocks", F.lit("x"))
    found = remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "words_removed"]
    left = [row["text"] for row in found.collect()]
    assert sorted(left, key=str) in (sorted([copied, "", own, own, copied, None], key=str), sorted([copied, copied, own, own, copied, None], key=str))


def test_a_text_is_looked_up_once_for_all_its_buckets(spark):
    members = spark.sql("SELECT id, 9L AS n_shingles, band, 100L + band AS bucket, id AS group FROM range(4) JOIN (SELECT id AS band FROM range(30))")
    centres = members.where("id = 0").selectExpr("bucket", "struct(id, n_shingles, group) AS centre")
    groups = spark.sql("SELECT 1L AS id, 0L AS component_id")
    links = spark.sql("SELECT 1L AS id, 0L AS centre")
    waiting = _waiting(members, centres, groups, links)
    rows = {(r["id"], r["bucket"], r["band"], r["n_shingles"], r["group"], r["links"]) for r in waiting.collect()}
    assert rows == {
        (id, 100 + band, band, 9, group, links) for band in range(30) for id, group, links in ((1, 0, 1), (2, 2, None), (3, 3, None))
    }
    plan = waiting._jdf.queryExecution().optimizedPlan().toString()
    # The buckets are taken apart above the joins that look texts up.
    assert plan.index("inline(places") < plan.index("Join LeftOuter")
