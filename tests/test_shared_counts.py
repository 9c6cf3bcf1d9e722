"""Lists compared with lists, which the playlist neighbours are found with."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cadenza.functions import pairs
from cadenza.functions.pairs import shared_counts


@pytest.fixture(scope="module")
def lists():
    draw = random.Random(5)
    return {id_: sorted(draw.sample(range(40), draw.randint(0, 12))) for id_ in range(90)} | {500: [41], 501: list(range(40))}


def _table(spark, lists):
    return spark.createDataFrame([(i, len(v), v) for i, v in lists.items()], "id long, size long, items array<int>")


def _expected(left, right):
    both = {(i, j): len(set(a) & set(b)) for i, a in left.items() for j, b in right.items()}
    return {(i, j, n, len(left[i]), len(right[j])) for (i, j), n in both.items() if n}


@pytest.mark.parametrize("block_size", [10, 100_000])
def test_every_pair_that_shares_an_item(spark, lists, block_size):
    left = {i: v for i, v in lists.items() if i % 3 == 0}
    found = [tuple(r) for r in shared_counts(_table(spark, left), _table(spark, lists), block_size=block_size).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(left, lists)


def test_counts_in_small_steps(monkeypatch, lists):
    monkeypatch.setattr(pairs, "_AT_ONCE", 7)
    ids, items = pa.array(list(lists)), pa.array(list(lists.values()), pa.list_(pa.int32()))
    held = pairs._HeldLists([pa.record_batch([ids, pc.list_value_length(items), items], names=["id", "size", "items"])])
    found = [pair for part in held.shared(items) for pair in zip(*(column.tolist() for column in part))]
    every = list(lists)
    assert sorted((every[i], every[j], n) for i, j, n in found) == sorted(row[:3] for row in _expected(lists, lists))


def test_the_closest_are_never_left_out(spark, lists):
    rows = shared_counts(_table(spark, lists), _table(spark, lists), best=3).collect()
    found, every = {tuple(r) for r in rows}, _expected(lists, lists)
    assert found < every
    for id_ in lists:
        ranked = sorted((r for r in every if r[0] == id_), key=lambda r: (-r[2] * r[2] / r[4], r[1]))
        assert set(ranked[:3]) <= found


def test_a_side_without_lists(spark, lists):
    none = _table(spark, lists).where("id < 0")
    assert shared_counts(none, _table(spark, lists)).isEmpty() and shared_counts(_table(spark, lists), none, 2).isEmpty()


def test_only_lists_are_shuffled(spark, lists):
    """An exchange above the comparison would carry every pair."""
    plan = shared_counts(_table(spark, lists), _table(spark, lists))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("MapInArrow")]
