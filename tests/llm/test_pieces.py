"""Piece encoding against the sentencepiece library, and spans against the source texts."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from cadenza.llm.pieces import PieceEncoder, decode_pieces, default_model, encode_pieces, normaliser_of
from corpus import ODD_TEXTS, invented_words, table

PARTS = [*"  ab\n\teé▁株𠮷ñ.,0\x00\x85　", "the ", "ing", "é", "​", "ｆ", "㍿", "ﬁ", "\r\n", "ｶﾞ"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_ids_and_spans_equal_the_library(library):
    draw, encoder = random.Random(1), PieceEncoder(default_model(), max_words=50)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 30))) for _ in range(5_000)]
    for text, found in zip(texts, encoder.encode(texts[:9]) + encoder.encode(texts[9:]), strict=True):
        expected = library.encode(text, return_type="proto").pieces
        assert found.ids.tolist() == [piece.id for piece in expected]
        assert found.bounds.tolist() == [0, *(piece.end for piece in expected)]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_compiled_character_maps_are_followed(rules):
    draw, library = random.Random(2), sentencepiece.SentencePieceNormalizer(rule_name=rules)
    normaliser = normaliser_of(library.serialized_model_proto())
    assert normaliser.characters
    for _ in range(3_000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 12)))
        expected, places = library.normalize(text, with_offsets=True)
        written, sources = normaliser.apply(text.encode())
        assert written.decode().replace(" ", "▁") == expected
        # The library counts characters, the alignment bytes.
        starts = [len(written.decode()[:i].encode()) for i in range(len(expected) + 1)]
        assert [len(text.encode()[: sources[i]].decode()) for i in starts] == places


def test_tables_are_encoded_and_decoded(spark, library):
    texts = [*ODD_TEXTS, " ".join(invented_words(4, 30_000)), "x" * 20_000]
    rows = decode_pieces(encode_pieces(table(spark, texts))).orderBy("id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row["piece_ids"] == library.encode(text or "") and row["decoded"] == (text or "")
        assert row["bounds"][-1] == len((text or "").encode()) and row["bounds"] == sorted(row["bounds"])
    assert encode_pieces(table(spark, [])).count() == 0
