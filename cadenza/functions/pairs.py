"""Pairs of lists that share items, and totals over lists of items, spread evenly over tasks.

A self-join on what two items have in common forms a row for every common
group of a pair, and shuffles it.  Here every item has its whole list of
groups, and ``shared_counts`` compares lists with lists instead, so that no
pair is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.partitioning import shuffle_partitions, spread


def _summed(items: np.ndarray, totals: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct item once, in order, with the sums of its totals and counts."""
    if not len(items):
        return items, totals, counts
    order = np.argsort(items, kind="stable")
    items = items[order]
    starts = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
    return items[starts], np.add.reduceat(totals[order], starts), np.add.reduceat(counts[order], starts)


def list_totals(lists: DataFrame, keys: Sequence[str], min_count: int = 1) -> DataFrame:
    """``(*keys, item, total, count)``: over the lists of a key, the weights and the number of those with each item.

    ``lists(*keys, items, weight)`` has one row per list of distinct integers.  The
    items of a list without a weight are left out of the key's result, and so are
    items in fewer than ``min_count`` lists.

    A list crosses the shuffle whole, at four bytes an item, and is taken apart only
    beside the others of its key.  Rows of single items would fill many times that.
    """

    def totals(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        left_out = []
        for batch in batches:
            items, weights = batch.column("items"), batch.column("weight")
            sizes = items.value_lengths().to_numpy(zero_copy_only=False)
            listed = np.repeat(weights.is_valid().to_numpy(zero_copy_only=False), sizes)
            flat = items.flatten().to_numpy(zero_copy_only=False)
            weight = np.repeat(weights.fill_null(0).to_numpy(zero_copy_only=False), sizes)[listed]
            left_out.append(flat[~listed])
            new = flat[listed], weight, np.ones(len(weight), np.int64)
            sums = _summed(*(np.concatenate(pair) for pair in zip(sums, new)))
        kept = (sums[2] >= min_count) & ~np.isin(sums[0], np.concatenate(left_out))
        columns = [pa.array(column[kept]) for column in sums]
        yield pa.record_batch([*(pa.repeat(value, len(columns[0])) for value in key), *columns], names=names)

    names = [*keys, "item", "total", "count"]
    types = dict(lists.dtypes)
    schema = ", ".join([*(f"{key} {types[key]}" for key in keys), "item int, total long, count long"])
    rows = lists.select(*keys, "items", F.col("weight").cast("long").alias("weight"))
    return spread(rows, *keys).groupBy(*keys).applyInArrow(totals, schema)


#: List entries of the left side that one task holds, counts that it works out at once, and pairs that it hands on together.
_HELD, _AT_ONCE, _PER_BATCH = 1 << 23, 1 << 21, 1 << 17


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The parts of a sorted batch that are of one tile and one side."""
    keys = 2 * batch.column("tile").to_numpy().astype(np.int64) + batch.column("other").to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    return (batch.slice(start, stop - start) for start, stop in zip(cuts, cuts[1:]) if stop > start)


class _HeldLists:
    """The left lists of a task, found by their items."""

    def __init__(self, batches: Sequence[pa.RecordBatch]) -> None:
        self.ids, self.sizes, lists = (pa.concat_arrays([batch.column(name) for batch in batches]) for name in ("id", "size", "items"))
        items, owners = _flat_lists(lists)
        self.owners = owners.astype(np.int32)[np.argsort(items, kind="stable")]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(items))])

    def shared(self, lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of a held list and of one of ``lists`` that share items, and how many they share."""
        items, rows = _flat_lists(lists)
        known = items < len(self.starts) - 1
        items, rows = items[known], rows[known]
        first = self.starts[items]
        hits = self.starts[items + 1] - first
        ends = np.searchsorted(rows, np.arange(len(lists) + 1))
        hits_before = np.concatenate([[0], np.cumsum(hits)])[ends]
        start = 0
        while start < len(lists):
            fitting = np.searchsorted(hits_before, hits_before[start] + _AT_ONCE, "right") - 1
            stop = min(max(start + 1, fitting), len(lists))
            part = slice(ends[start], ends[stop])
            n = hits[part]
            places = np.arange(n.sum()) + np.repeat(first[part] - np.cumsum(n) + n, n)
            cells = np.repeat((rows[part] - start) * len(self.ids), n) + self.owners[places]
            if (stop - start) * len(self.ids) <= 4 * _AT_ONCE:
                counts = np.bincount(cells)
                found = np.flatnonzero(counts)
                counts = counts[found]
            else:
                found, counts = np.unique(cells, return_counts=True)
            yield found % len(self.ids), found // len(self.ids) + start, counts
            start = stop


def _flat_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All items of an array of lists, and the place of the list that each is in."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(lists)), sizes)


class _Closest:
    """The ``best`` closest others of each held list among the pairs seen so far."""

    def __init__(self, n_lists: int, best: int) -> None:
        self.best, self.room = best, 2 * n_lists * best + _AT_ONCE
        self.floor = np.full(n_lists, -1.0)
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.waiting = 0

    def add(self, held: np.ndarray, other: np.ndarray, shared: np.ndarray, other_size: np.ndarray) -> None:
        closeness = shared.astype(np.float64) * shared / other_size
        near = closeness >= self.floor[held]
        self.parts.append(tuple(column[near] for column in (held, closeness, other, shared, other_size)))
        self.waiting += int(near.sum())
        if self.waiting > self.room:
            self.cut()

    def cut(self) -> tuple[np.ndarray, ...]:
        """Forget all but the closest; those that are left."""
        held, closeness, other, *_ = columns = [np.concatenate(column) for column in zip(*self.parts)]
        order = np.lexsort((other, -closeness, held))
        held = held[order]
        place = np.arange(len(held)) - np.searchsorted(held, held)
        last = place == self.best - 1
        self.floor[held[last]] = closeness[order][last]
        kept = order[place < self.best]
        self.parts, self.waiting = [tuple(column[kept] for column in columns)], len(kept)
        return self.parts[0]


def shared_counts(
    left: DataFrame, right: DataFrame, best: int | None = None, block_size: int = 100_000, min_shared: int = 1
) -> DataFrame:
    """``(id, other_id, shared, size, other_size)``: items that a left and a right list share, for every pair with ``min_shared``.

    Both sides are ``(id, size long, items array<int>)`` with distinct small numbers in
    each list.  ``size`` is passed on.  With ``best``, which needs long ids, pairs that are not among the
    ``best`` of their left list by ``shared * shared / other_size``, then the smaller
    ``other_id``, may be left out, which bounds what a ranking has to sort.

    Left lists are dealt into blocks of at most about ``block_size``, and right lists into as many as
    keep all tasks busy.  Each pair of blocks is a tile: its task holds the left lists, and the
    right lists pass by.  Only lists are shuffled, once for each block of the other side.
    """
    tasks = shuffle_partitions(left)
    load = F.sum(F.size("items") + F.lit(best or 0)) / F.lit(_HELD)
    needed = left.agg(F.ceil(F.greatest(load, F.count("*") / F.lit(block_size), F.lit(tasks**0.5))).cast("int")).scalar()
    names = ["id", "other_id", "shared", "size", "other_size"]

    def pairs(
        held: _HeldLists, mine: np.ndarray, ids: pa.Array, sizes: pa.Array, theirs: np.ndarray, shared: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(mine), _PER_BATCH):
            part = slice(start, start + _PER_BATCH)
            own, other = pa.array(mine[part]), pa.array(theirs[part])
            columns = [held.ids.take(own), ids.take(other), pa.array(shared[part]), held.sizes.take(own), sizes.take(other)]
            yield pa.record_batch(columns, names=names)

    def count_tile(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, closest = [], None, None
        for run in runs:
            if not run.column("other")[0].as_py():
                waiting.append(run)
                continue
            if not waiting:
                return
            if held is None:
                held = _HeldLists(waiting)
                closest = _Closest(len(held.ids), best) if best else None
            ids, sizes = run.column("id"), run.column("size")
            for mine, theirs, shared in held.shared(run.column("items")):
                enough = shared >= min_shared
                mine, theirs, shared = mine[enough], theirs[enough], shared[enough]
                if closest:
                    closest.add(mine, ids.to_numpy()[theirs], shared, sizes.to_numpy()[theirs])
                else:
                    yield from pairs(held, mine, ids, sizes, theirs, shared)
        if closest:
            mine, _, other, shared, other_size = closest.cut()
            yield from pairs(held, mine, pa.array(other), pa.array(other_size), np.arange(len(other)), shared)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in _runs(batch))
        for _, of_tile in groupby(runs, lambda run: run.column("tile")[0].as_py()):
            yield from count_tile(of_tile)

    sides = []
    for other, rows in ((False, left), (True, right)):
        rows = rows.select("id", F.col("size").cast("long").alias("size"), "items", needed.alias("lefts"))
        rows = rows.withColumn("rights", F.ceil(F.lit(tasks) / F.col("lefts")).cast("int"))
        own, every = ("rights", "lefts") if other else ("lefts", "rights")
        rows = rows.withColumn(own[:-1], F.pmod(F.xxhash64("id"), own).cast("int"))
        rows = rows.withColumn(every[:-1], F.explode(F.sequence(F.lit(0), F.col(every) - 1)))
        tile = (F.col("left") * F.col("rights") + F.col("right")).alias("tile")
        sides.append(rows.select(tile, F.lit(other).alias("other"), "id", "size", "items"))
    # Left lists come first in every tile.
    tiles = spread(sides[0].unionByName(sides[1]), "tile").sortWithinPartitions("tile", "other")
    types = dict(zip(names, (dict(left.dtypes)["id"], dict(right.dtypes)["id"])))
    return tiles.mapInArrow(count, ", ".join(f"{name} {types.get(name, 'long')}" for name in names))
