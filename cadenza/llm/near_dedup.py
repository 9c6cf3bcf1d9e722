"""Near-duplicate detection with one-permutation MinHash.

1. Every text becomes its set of word shingles, as 64-bit hashes.  Texts with
   the same set are copies, of which one goes on.
2. One pass over a set fills all bins of a signature: the hash range is cut
   into equal bins and each keeps its smallest hash.  An empty bin borrows the
   value of a bin chosen by a hash of the pair (bin, attempt), which is the
   same in every text.
3. Bands of the signature are bucket keys, longer ones for a higher limit.  In
   each bucket every text is compared with one centre only, so a bucket gives
   one candidate per member at most, whatever its size.
4. Candidates are confirmed on the full sets.
5. A centre has then met its whole bucket and leaves it.  Buckets that still hold
   texts from different groups are split by three further bands each, and every part
   gets a centre of its own: the text with the most links, which an original has
   among its edited copies, then the smallest set.  Parts hold ever closer texts,
   and the search ends when each is one group.

Pairs grow with the number of texts, not with its square.  The price is that a link
can be missed if other texts were centres until a split parted its two ends, and
no other links join them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.components import component_ids
from cadenza.llm.tables import broadcast_up_to
from cadenza.sources.workspace import write_table

SHINGLE_WORDS = 5
BANDS = 40
#: How often texts at the limit should share a band, at least: all of 40 differ once in 2,800 times.
BAND_CHANCE = 0.18
#: Further bands that each split a mixed bucket.
SPLITS = 3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Values spread evenly over 64 bits by two multiply-and-shift steps."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * _MIX
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=256)
def _lenders(bins: int, block: int, attempts: int = 64) -> np.ndarray:
    """The bins that each empty bin (columns) asks for a value, attempt by attempt (rows)."""
    attempt = np.arange(block * attempts + 1, (block + 1) * attempts + 1, dtype=np.uint64)
    asking = np.arange(bins, dtype=np.uint64) << np.uint64(20)
    return (_mixed(attempt[:, None] + asking) % np.uint64(bins)).astype(np.int64)


def signature(hashes: np.ndarray, bins: int) -> np.ndarray:
    """The densified one-permutation signature of a set of 64-bit hashes.

    ``hashes`` must be sorted, unsigned and not empty.
    """
    bin_of = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    filled, first = np.unique(bin_of, return_index=True)
    values = np.zeros(bins, dtype=np.uint64)
    full = np.zeros(bins, dtype=bool)
    values[filled], full[filled] = hashes[first], True
    result, empty, block = values.copy(), np.flatnonzero(~full), 0
    while len(empty):
        sources = _lenders(bins, block)[:, empty]
        hits = full[sources]
        found, first = hits.any(axis=0), hits.argmax(axis=0)
        result[empty[found]] = values[sources[first, np.arange(len(empty))][found]]
        empty, block = empty[~found], block + 1
    return result


class _WordHashes(dict):
    """64-bit hashes of words, each worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes | None, shingle_words: int, word_hashes: dict[bytes, int]) -> np.ndarray:
    """The distinct hashed shingles of a whole UTF-8 text, sorted.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    # On bytes, both methods know ASCII only: A-Z, and space and tab to carriage return.
    found = text.lower().split() if text else []
    hashes = np.fromiter(map(word_hashes.__getitem__, found), np.uint64, len(found))
    size = min(len(found), shingle_words)
    sums = np.full(len(found) - size + 1 if size else 0, size, dtype=np.uint64)
    # An odd factor for each place makes the order of words count.
    for place, factor in enumerate(_mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
        sums += hashes[place : place + len(sums)] * factor
    return np.unique(_mixed(sums))


def _sets_of(batch: pa.RecordBatch, shingle_words: int) -> Iterator[np.ndarray]:
    """The shingle set of each text of a batch, which also bounds how many words are remembered."""
    word_hashes = _WordHashes()
    return (shingle_set(text.as_py(), shingle_words, word_hashes) for text in batch.column("content"))


def shingle_sets(texts: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``shingles``, the ``shingle_set`` of each text in ``content``."""
    schema = pa.schema({"id": pa.int64(), "shingles": pa.list_(pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles.view(np.int64) for shingles in _sets_of(batch, shingle_words)]
            yield pa.record_batch([batch.column("id"), pa.array(sets, schema.field("shingles").type)], schema=schema)

    return texts.mapInArrow(read, "id long, shingles array<long>")


_SIGNED_DDL = "id long, n_shingles long, digest binary, bands array<long>"
_SIGNED = pa.schema(
    {"id": pa.int64(), "n_shingles": pa.int64(), "digest": pa.binary(), "bands": pa.list_(pa.int64())}
)


def _band_rows(min_similarity_pct: int) -> int:
    """The most rows of a band that texts at the limit share with ``BAND_CHANCE``; 42 at most."""
    similarity = min(max(min_similarity_pct / 100, 0.01), 0.96)
    return max(1, int(math.log(BAND_CHANCE) / math.log(similarity)))


def _signed(texts: DataFrame, band_rows: int) -> DataFrame:
    """Size, digest and band keys of every text's shingles; a text without any has no keys."""
    weights = _mixed(np.arange(1, band_rows + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for shingles in _sets_of(batch, SHINGLE_WORDS):
                sizes.append(len(shingles))
                digests.append(hashlib.md5(shingles.tobytes()).digest())
                if not len(shingles):
                    bands.append(None)
                    continue
                rows = _mixed(signature(shingles, BANDS * band_rows)).reshape(BANDS, band_rows)
                bands.append(_mixed((rows * weights).sum(axis=1, dtype=np.uint64)).view(np.int64))
            found = (pa.array(c, f.type) for c, f in zip((sizes, digests, bands), list(_SIGNED)[1:]))
            yield pa.record_batch([batch.column("id"), *found], schema=_SIGNED)

    return texts.mapInArrow(sign, _SIGNED_DDL)


def _buckets(signed: DataFrame) -> DataFrame:
    """The members of every bucket that holds two texts or more; each is a group of its own."""
    keys = signed.select("id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    keys = keys.select("id", "n_shingles", "band", F.xxhash64("band", "key").alias("bucket"), F.col("id").alias("group"))
    return _of_several_groups(keys)


def _of_several_groups(members: DataFrame) -> DataFrame:
    """The members of buckets that hold texts from different groups."""
    ends = members.groupBy("bucket").agg(F.min("group").alias("first"), F.max("group").alias("last"))
    return members.join(ends.where("first < last").select("bucket"), "bucket")


def _waiting(members: DataFrame, centres: DataFrame, groups: DataFrame, links: DataFrame) -> DataFrame:
    """Members of still mixed buckets that have not been centres there, with their groups and numbers of links."""
    left = members.select("bucket", "id", "n_shingles", "band").join(
        centres.select("bucket", "centre.id"), ["bucket", "id"], "left_anti"
    )
    ends = links.select(F.explode(F.array("id", "centre")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    # Groups and links are looked up once for each text, however many buckets it is in.
    texts = left.groupBy("id", "n_shingles").agg(F.collect_list(F.struct("bucket", "band")).alias("places"))
    known = texts.join(groups, "id", "left").join(ends, "id", "left")
    return _of_several_groups(
        known.select("id", "n_shingles", F.coalesce("component_id", "id").alias("group"), "links", F.inline("places"))
    )


def _split(members: DataFrame, bands: DataFrame) -> DataFrame:
    """The still mixed parts into which the next bands split each bucket."""
    following = F.array(*(F.pmod(F.col("band") + step, F.lit(BANDS)) for step in range(1, SPLITS + 1)))
    places = F.collect_list(F.struct("bucket", "band")).alias("places")
    texts = members.groupBy("id", "n_shingles", "group", "links").agg(places).join(bands, "id")
    parts = texts.select("id", "n_shingles", "group", "links", "bands", F.inline("places")).withColumn("band", F.explode(following))
    return _of_several_groups(
        parts.withColumn("bucket", F.xxhash64("bucket", "band", F.get("bands", F.col("band")))).drop("bands")
    )


def _centres(members: DataFrame) -> DataFrame:
    """One centre of every bucket: most links, then fewest shingles, then the smallest id."""
    links = F.coalesce("links", F.lit(0)) if "links" in members.columns else F.lit(0)
    rank = F.struct(links, -F.col("n_shingles"), -F.col("id"))
    return members.groupBy("bucket").agg(F.max_by(F.struct("id", "n_shingles", "group"), rank).alias("centre"))


def _candidates(members: DataFrame, centres: DataFrame, min_similarity_pct: int) -> DataFrame:
    """Pairs of a bucket's centre and members of other groups whose sizes allow a link."""
    small, large = (f("n_shingles", "centre.n_shingles") for f in (F.least, F.greatest))
    return (
        members.join(centres, "bucket")
        .where((F.col("group") != F.col("centre.group")) & (100 * small >= min_similarity_pct * large))
        .select(F.greatest("id", "centre.id").alias("id"), F.least("id", "centre.id").alias("centre"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, min_similarity_pct: int) -> DataFrame:
    """The pairs whose whole shingle sets are as similar as asked for."""
    # Later rounds have few pairs, and only their sets have to be shuffled.
    paired = pairs.select(F.explode(F.array("id", "centre")).alias("id")).distinct()
    texts, sides = texts.join(broadcast_up_to(paired), "id", "left_semi"), pairs
    for side in ("id", "centre"):
        sides = sides.join(texts.select(F.col("id").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    both = F.size(F.array_intersect("id_set", "centre_set"))
    sized = sides.select("id", "centre", both.alias("both"), (F.size("id_set") + F.size("centre_set")).alias("sizes"))
    return sized.where(100 * F.col("both") >= min_similarity_pct * (F.col("sizes") - F.col("both"))).select(
        "id", "centre"
    )


def near_duplicates(
    docs: DataFrame, min_similarity_pct: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose word shingles overlap by ``min_similarity_pct`` or more.

    Returns one row per input row: ``id``, ``n_shingles``, ``component_id``
    (the smallest id that links of similar documents reach) and ``kept``
    (whether that is its own id).

    Null and empty texts have no shingles and are linked with nothing.  Rows
    without an id are kept and not linked.  Rows that share an id are one
    document.  An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("content"))
    signed = write_table(_signed(texts, _band_rows(min_similarity_pct)), "signatures")
    usable = signed.where("id IS NOT NULL AND n_shingles > 0")
    # Written, so that the last join reads a table and Spark can split a text with very many copies.
    copies = write_table(usable.groupBy("digest").agg(F.min("id").alias("first_id")), "first-copies")
    firsts = usable.join(copies.select("digest", F.col("first_id").alias("id")), ["digest", "id"], "left_semi")
    buckets = write_table(_buckets(firsts.dropDuplicates(["digest"])), "buckets")
    groups = _groups(texts, usable.select("id", "bands"), buckets, min_similarity_pct).withColumnRenamed("id", "first_id")
    component = F.coalesce("component_id", "first_id", "id")
    return (
        signed.join(copies, "digest", "left")
        .join(groups, "first_id", "left")
        .select(
            "id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def _groups(texts: DataFrame, bands: DataFrame, buckets: DataFrame, min_similarity_pct: int) -> DataFrame:
    """The components that confirmed links form once every part of each bucket is one group."""
    ids = write_table(buckets.select("id").distinct(), "bucketed-ids")
    ids = broadcast_up_to(ids)
    sets = write_table(shingle_sets(texts.join(ids, "id", "left_semi")), "shingle-sets")
    bands = write_table(bands.join(ids, "id", "left_semi"), "bucketed-bands")

    members, links, tried, groups = buckets, None, None, None
    while True:
        centres = write_table(_centres(members), "centres")
        pairs = _candidates(members, centres, min_similarity_pct)
        if tried is not None:
            pairs = pairs.join(tried, ["id", "centre"], "left_anti")
        pairs = write_table(pairs, "candidates")
        found = write_table(_confirmed(pairs, sets, min_similarity_pct), "links")
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        if groups is None or not found.isEmpty():
            known = found if groups is None else found.unionByName(groups.toDF("id", "centre"))
            groups = component_ids(known, "id", "centre")
        waiting = write_table(_waiting(members, centres, groups, links), "mixed-buckets")
        if waiting.isEmpty():
            return groups
        members = write_table(_split(waiting, bands), "parts")
        if members.isEmpty():
            return groups
