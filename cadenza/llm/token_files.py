"""Token ids in compressed binary chunks.

A token table has one row per chunk.  Each chunk holds the ids of whole
documents, in ascending order of their ids, cut into blocks of a fixed size.
A block of unsigned 32-bit ids is transposed into its four byte planes, and
each plane is compressed with zstandard: the planes of high bytes are nearly
constant, those of low bytes are left free of them.  ``plane_bytes`` is the
index of a chunk: the compressed length of every plane of every block, in
order, from which a reader finds any block without decoding the others.

Chunks are stored as rows of Parquet files, so every store that Spark writes
to can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tokens import default_tokenizer, encoder

BLOCK_IDS = 65_536
CHUNK_IDS = 1_048_576
_ID_BYTES = 4
_CHUNKS = (
    "shard int, chunk int, start long, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
    "plane_bytes array<int>, planes binary"
)
_CHUNK_TYPES = pa.schema(
    {
        "shard": pa.int32(),
        "chunk": pa.int32(),
        "start": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "plane_bytes": pa.list_(pa.int32()),
        "planes": pa.binary(),
    }
)


def encode_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Compressed byte planes of all blocks of ``ids``, and the length of each."""
    compress = zstandard.ZstdCompressor(level=3).compress
    planes = [
        compress(plane.tobytes())
        for first in range(0, len(ids), block_ids)
        for plane in ids[first : first + block_ids].astype("<u4").view(np.uint8).reshape(-1, _ID_BYTES).T
    ]
    return [len(plane) for plane in planes], b"".join(planes)


def decode_planes(plane_bytes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``encode_planes`` has stored."""
    decompress = zstandard.ZstdDecompressor().decompress
    ends = np.cumsum([0, *plane_bytes])
    parts = [
        np.frombuffer(decompress(planes[start:end]), dtype=np.uint8) for start, end in zip(ends[:-1], ends[1:])
    ]
    blocks = [
        np.stack(parts[first : first + _ID_BYTES], axis=1).reshape(-1).view("<u4")
        for first in range(0, len(parts), _ID_BYTES)
    ]
    return np.concatenate(blocks) if blocks else np.empty(0, dtype="<u4")


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int = 0,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the ids of all whole texts, each ended by ``end_id``, to a new folder ``path``.

    A null or empty text is its end id alone.  Rows with the same id all
    stay, side by side; rows without an id come first.  An empty table gives
    a folder without chunks.  Other columns are ignored.
    """
    vocabulary = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, shard = encoder(vocabulary).encode, TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4")
        chunk = start = size = 0
        doc_ids: list[int | None] = []
        arrays: list[np.ndarray] = []

        def stored() -> pa.RecordBatch:
            lengths, planes = encode_planes(np.concatenate(arrays))
            row = (shard, chunk, start, size, doc_ids, [len(ids) for ids in arrays], lengths, planes)
            return pa.RecordBatch.from_pylist([dict(zip(_CHUNK_TYPES.names, row))], schema=_CHUNK_TYPES)

        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                doc_ids.append(doc_id)
                arrays.append(np.concatenate([ids_of(text), end]))
                size += len(arrays[-1])
                if size >= CHUNK_IDS:
                    yield stored()
                    chunk, start, size = chunk + 1, start + size, 0
                    doc_ids, arrays = [], []
        if arrays:
            yield stored()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("content"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, _CHUNKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table, decoded from its chunks.

    One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = decode_planes(chunk["plane_bytes"], chunk["planes"])
                ends = np.cumsum(chunk["doc_tokens"])
                starts = ends - chunk["doc_tokens"]
                columns = {
                    "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                    "start": pa.array(chunk["start"] + starts),
                    "n_tokens": pa.array(chunk["doc_tokens"], pa.int64()),
                    "ids": pa.array([ids[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()),
                }
                yield pa.record_batch(columns)

    chunks = spark.read.schema(_CHUNKS).parquet(path)
    # One row for each task that wrote a shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("ids_in_shard"))
    firsts = shards.select("shard", F.coalesce(F.sum("ids_in_shard").over(before), F.lit(0)).alias("first"))
    placed = chunks.join(F.broadcast(firsts), "shard").select(
        (F.col("start") + F.col("first")).alias("start"), "doc_ids", "doc_tokens", "plane_bytes", "planes"
    )
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
