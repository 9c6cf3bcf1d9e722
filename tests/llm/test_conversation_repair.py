"""Conversation repair against a search over all edits.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import product

import pytest

from cadenza.llm import conversation_repair as repair
from cadenza.llm.conversation_repair import cheapest, conversation_digests, joined_spans, parsed, repair_conversations

ORDER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def searched(turns):
    """Cost and audit of the cheapest repair, found one edit at a time."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, turn, last = heapq.heappop(queue)
        if (turn, last) in done:
            continue
        done.add((turn, last))
        if turn == len(turns) and last in ("", "a"):
            return cost, audit
        options = [(2, "I", turn, new) for new in "ua"]
        if turn < len(turns):
            role, fault = turns[turn]
            options.append((3, "D", turn + 1, None))
            if fault != "d":
                extra = int(fault == "t")
                options += [(extra, "K", turn + 1, role), *((2 + extra, "R", turn + 1, new) for new in "ua")]
        for more, edit, after, new in options:
            if new is None or (last, new) in ORDER:
                heapq.heappush(queue, (cost + more, audit + edit, after, last if new is None else new))


def test_every_short_conversation_is_repaired_at_least_cost():
    kinds = ["".join(kind) for kind in product("sua ", "-dt")]
    for length in range(1, 4):
        for turns in product(kinds, repeat=length):
            assert cheapest(parsed("".join(turns))) == searched(turns)


def test_blocks_of_a_long_conversation_give_the_same_parse():
    draw = random.Random(3)
    for length in (7, 40, 90):
        turns = [draw.choice("ssuuuaaa ") + draw.choice("---dt") for _ in range(length)]
        blocks = [parsed("".join(turns[i : i + 6])) for i in range(0, length, 6)]
        assert cheapest(joined_spans(blocks)) == searched(turns)
        assert joined_spans(blocks).illegal == parsed("".join(turns)).illegal


SCHEMA = "conv_id long, turn int, role string, text string, step int, place string"


def _table(spark, turns):
    return spark.createDataFrame([(*turn, 9, "x") for turn in turns], SCHEMA)


def _found(spark, turns):
    repaired = repair_conversations(_table(spark, turns))
    kept = {}
    for row in repaired.turns.orderBy("conv_id", "step").collect():
        kept.setdefault(row["conv_id"], []).append((row["edit"], row["role"], row["text"]))
    digests = {row["conv_id"]: row["sha256"] for row in conversation_digests(repaired.turns).collect()}
    for conversation, rows in kept.items():
        lines = "\n".join(f"{role}:{text}" for _, role, text in rows)
        assert digests[conversation] == hashlib.sha256(lines.encode()).hexdigest()
    return {row["conv_id"]: tuple(row)[1:] for row in repaired.conversations.collect()}, kept


def test_faults_are_counted_and_mended(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "Hello."), (2, 1, "user", " \t"), (2, 2, "user", "Hello."), (2, 5, "assistant", "well"),
        (3, 4, "tool", "Made-up result."), (3, None, None, None), (3, 9, "assistant", "Done!"),
        (4, None, "assistant", "\n"),
        (None, 1, "user", "Who?"),
    ]
    found, kept = _found(spark, turns)
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 7, "KDDK"),
        3: (4, 1, 0, 0, 2, 5, "DRK"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert kept[3] == [("R", "user", "Made-up result."), ("K", "assistant", "Done!")]
    assert kept[None] == [("K", "user", "Who?"), ("I", "assistant", "")] and 4 not in kept


@pytest.mark.parametrize("blocks", [64, 2])
def test_one_conversation_may_hold_most_turns(spark, monkeypatch, blocks):
    monkeypatch.setattr(repair, "BLOCKS", blocks)
    draw = random.Random(4)
    long = [(7, i, draw.choice(["user", "assistant", "system"]), f"Made-up turn {i // 2}" + draw.choice(".. ")) for i in range(2_000)]
    found, kept = _found(spark, [*long, (8, 1, "user", "Hello."), (8, 2, "assistant", "Hi.")])
    seen, codes = set(), []
    for _, _, role, text in long:
        codes.append(role[0] + ("d" if (role, text) in seen else "-" if text.endswith(".") else "t"))
        seen.add((role, text))
    assert found[7][5:] == searched(codes) and found[8][5:] == (0, "KK")
    assert [role[0] for _, role, _ in kept[7]] in (["s"] * (len(kept[7]) % 2) + ["u", "a"] * (len(kept[7]) // 2),)


def test_an_empty_table_has_no_conversations(spark):
    assert _found(spark, []) == ({}, {})
