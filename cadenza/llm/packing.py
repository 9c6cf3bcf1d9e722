"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces that fit a sequence, and the pieces are packed
by hierarchical best fit.  Each task packs its own pieces, largest first, into
the fullest bin that still has room.  Nearly full bins are finished.  The
others go on to the next round as items of their own, in fewer tasks, until
one task has packed all that was left or the bins no longer combine.

Only lengths and ids of pieces move between tasks, never text or tokens.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tokens import default_tokenizer, encoder
from cadenza.sources.workspace import write_table

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECE_TYPES = pa.schema(
    {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
)
_PACKED = f"{_PIECES}, sequence_id long, offset long, finished boolean"


def cut_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut them to ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length`` and ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers).  A text that fits stays whole.
    In longer ones all pieces but the first have full length.  A null or
    empty text is a piece of the end id alone; repeated rows give repeated
    pieces; other columns are ignored.
    """
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows) if rows else [[]] * len(_PIECE_TYPES)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _PIECE_TYPES)], schema=_PIECE_TYPES)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("content"))
    return texts.mapInArrow(cut, _PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place items, largest first, each into the fullest bin with room for it.

    Returns the bin of each item, its offset there, and the fill of each bin.
    Bins are kept by their free space, and the free spaces in use are the bits
    of one integer, so finding the best bin takes one shift.
    """
    bins = np.empty(len(sizes), dtype=np.int64)
    offsets = np.empty(len(sizes), dtype=np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use = 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        fitting = in_use >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                in_use ^= 1 << room
        else:
            room, place = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = place, fills[place]
        fills[place] += size
        by_room[room - size].append(place)
        in_use |= 1 << (room - size)
    return bins, offsets, np.array(fills, dtype=np.int64)


def _pack_round(capacity: int, full_at: int, number: int):
    """A task of one round: packs the bins among its rows as items of their total length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        if number == 0:
            item = np.arange(len(rows))
        else:
            item = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)[1]
        sizes = np.bincount(item, weights=rows["length"].to_numpy()).astype(np.int64)
        bins, offsets, fills = best_fit(sizes, capacity)
        own = (number << 56) + (TaskContext.get().partitionId() << 32)
        placed = {
            "sequence_id": own + bins[item],
            "offset": rows["offset"].to_numpy() + offsets[item],
            "finished": fills[bins[item]] >= full_at,
        }
        packed = rows.drop_columns(["sequence_id", "offset"])
        for name, values in placed.items():
            packed = packed.append_column(name, pa.array(values))
        yield from packed.to_batches()

    return pack


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, slack: float = 0.01, pieces_per_task: int = 50_000
) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` in that sequence.

    Sequences are filled without gaps from offset 0 and hold ``capacity``
    tokens at most.  A bin is finished once less than ``slack`` of it is free.
    Every task gets about ``pieces_per_task`` pieces.  Each round is written
    to the shared work folder, so it survives lost executors.  Repeated pieces
    are packed as often as they come; an empty table gives an empty result.
    """
    full_at = math.ceil(capacity * (1 - slack))
    left = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    count, n_bins, done, number = pieces.count(), math.inf, None, 0
    while True:
        tasks = max(1, math.ceil(count / pieces_per_task))
        keys = ["sequence_id"] if number else ["doc_id", "piece"]
        packed = write_table(
            left.repartition(tasks, *keys).mapInArrow(_pack_round(capacity, full_at, number), _PACKED),
            f"packing-{number}",
        )
        open_bins = packed.where("not finished")
        count, left_bins = open_bins.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        last = tasks == 1 or left_bins > 0.95 * n_bins
        kept = packed if last else packed.where("finished")
        done = kept if done is None else done.unionByName(kept)
        if last:
            return done.drop("finished")
        left, n_bins, number = open_bins.drop("finished"), left_bins, number + 1


def pack_documents(docs: DataFrame, capacity: int = 1024, **options) -> DataFrame:
    """Cut whole documents into pieces and pack those: ``cut_into_pieces``, then ``pack_pieces``."""
    return pack_pieces(write_table(cut_into_pieces(docs, capacity, **options), "pieces"), capacity)
