"""Token ids, token files and packing against whole-text encoding and round trips."""

from __future__ import annotations

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cadenza.llm.packing import best_fit, cut_into_pieces, pack_documents, pack_pieces
from cadenza.llm.token_files import decode_planes, encode_planes, read_token_files, write_token_files
from cadenza.llm.tokens import TokenEncoder, default_tokenizer
from cadenza.sources.workspace import work_path
from corpus import ODD_TEXTS, sentences, table

WHOLE = Tokenizer.from_file(default_tokenizer())
ENCODER = TokenEncoder(default_tokenizer(), max_parts=50)
TEXTS = [*ODD_TEXTS, *("\n".join(sentences(seed, 3 + 40 * (seed % 5))) for seed in range(30))]


def _ids(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from(list(" \n\t\x85\x1c aBé'sß.,|1#_中́²\x00"))) | st.text())
def test_parts_have_the_ids_of_the_whole_text(text):
    assert ENCODER.encode(text).tolist() == _ids(text)


@given(st.lists(st.integers(0, 2**32 - 1), max_size=300), st.integers(1, 64))
def test_planes_return_the_ids(ids, block_ids):
    assert decode_planes(*encode_planes(np.array(ids, dtype="<u4"), block_ids)).tolist() == ids


def test_token_files_round_trip(spark):
    path = work_path(spark, "token-files")
    write_token_files(table(spark, TEXTS).repartition(5), path)
    rows = read_token_files(spark, path).orderBy("start").collect()
    start = 0
    for doc_id, (row, text) in enumerate(zip(rows, TEXTS, strict=True)):
        expected = [*_ids(text), 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(expected))
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected
        start += len(expected)


def test_token_files_of_an_empty_table(spark):
    path = work_path(spark, "token-files")
    write_token_files(table(spark, []), path)
    assert read_token_files(spark, path).count() == 0


def _check_packed(rows, capacity):
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_pieces_cover_each_document_and_sequences_have_no_gaps(spark):
    rows = pack_documents(table(spark, TEXTS), 256).collect()
    for doc_id, text in enumerate(TEXTS):
        ids, pieces = [*_ids(text), 2], sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        end = 0
        for number, piece in enumerate(pieces):
            part = np.array(ids[end : end + piece["length"]], dtype="<u4")
            assert (piece["piece"], piece["start"], piece["ids_crc32"]) == (number, end, zlib.crc32(part.tobytes()))
            assert number == 0 or piece["length"] == 256
            end += piece["length"]
        assert end == len(ids) and (len(ids) > 256 or len(pieces) == 1)
    total = sum(row["length"] for row in rows)
    assert _check_packed(rows, 256) <= 1.1 * total / 256 + 1


def test_several_rounds_pack_as_tightly_as_one(spark):
    pieces = cut_into_pieces(table(spark, ["word " * (i % 180) for i in range(1500)]), 256)
    total = pieces.groupBy().sum("length").first()[0]
    packed = pack_pieces(pieces, 256, pieces_per_task=100).collect()
    assert len(packed) == 1500
    assert _check_packed(packed, 256) <= 1.05 * total / 256 + 1


def test_best_fit_takes_the_fullest_bin_with_room():
    bins, offsets, fills = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert (bins.tolist(), offsets.tolist(), fills.tolist()) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8], [10, 10])


def test_packing_an_empty_table(spark):
    assert pack_documents(table(spark, [])).count() == 0
