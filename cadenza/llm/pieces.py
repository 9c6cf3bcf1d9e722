"""SentencePiece encoding that keeps track of where each piece comes from.

1. A text is normalised by the character map compiled into the model: at each
   place the longest prefix that the map knows is replaced.  Every normalised
   byte remembers the source byte it was read from.
2. The normalised text is cut into words, which no piece of the vocabulary
   crosses, and each distinct word is segmented once per worker.
3. Piece lengths add up to places in the normalised text, which the alignment
   projects to byte spans of the source.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MODEL = "piece_bpe_32k.model"
#: Words that a Python worker keeps: about 100 MB.
MAX_WORDS = 500_000
#: Texts that are encoded at once.
_TEXTS = 500
_SPACE = "▁"
_LETTER = re.compile(r"[^\W\d_]")
#: Field 3 of a model file: a normaliser that only writes spaces as pieces do.
_PLAIN_NORMALISER = b"\x1a\x10\x0a\x08identity\x12\x00\x18\x00\x20\x00"


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a serialised protocol buffer."""
    place = 0

    def number() -> int:
        nonlocal place
        value = shift = 0
        while True:
            byte = message[place]
            place += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while place < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, message[place : place + size]
            place += size


class CharacterMap:
    """The compiled character map: a double-array trie of prefixes, then their replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._texts = compiled[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, text: bytes, place: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text`` from ``place`` on."""
        units, found = self._units, None
        node = _first_child(units[0])
        for end in range(place, len(text)):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= _first_child(unit)
            if unit & 0x100:
                start = units[node] & 0x7FFFFFFF
                found = end + 1 - place, self._texts[start : self._texts.index(b"\0", start)]
        return found


def _first_child(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


class Normaliser(NamedTuple):
    """How a model rewrites a text before it is segmented."""

    characters: CharacterMap
    add_prefix: bool
    single_spaces: bool

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray | None]:
        """The normalised text, and for each of its bytes and its end the source byte it was read from.

        The alignment is null where only a space was put in front.
        """
        if not self.characters and not self.single_spaces:
            return (b" " + text if text and self.add_prefix else text), None
        written, sources, place = bytearray(), [], 0
        while place < len(text):
            size, new = (self.characters and self.characters.longest(text, place)) or self._one_character(text, place)
            for byte in new:
                if byte != 32 or not self.single_spaces or (written and written[-1] != 32):
                    written.append(byte)
                    sources.append(place)
            place += size
        end = len(text) if written else 0
        while self.single_spaces and written.endswith((b" ", _SPACE.encode())):
            size = 1 if written[-1] == 32 else len(_SPACE.encode())
            end = sources[-size]
            del written[-size:], sources[-size:]
        if written and self.add_prefix:
            written.insert(0, 32)
            sources.insert(0, sources[0])
        return bytes(written), np.array([*sources, end], np.int32)

    @staticmethod
    def _one_character(text: bytes, place: int) -> tuple[int, bytes]:
        size = 1
        while place + size < len(text) and text[place + size] & 0xC0 == 0x80:
            size += 1
        return size, text[place : place + size]


class Encoded(NamedTuple):
    """Piece ids, and the source bytes at which pieces meet: piece ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    ids: np.ndarray
    bounds: np.ndarray


def word_pattern(pieces: list[str]) -> re.Pattern:
    """Words that no piece crosses: spaces with the letters, or with the other characters, that follow.

    Letters that some piece joins with another character count as other characters.
    """
    joined = {pair for piece in pieces for pair in zip(piece, piece[1:]) if _SPACE not in pair}
    others = {char for pair in joined for char in pair if not _LETTER.match(char)}
    more = others
    while more:
        more = {char for pair in joined if not others.isdisjoint(pair) for char in pair} - others
        others = others | more
    letters = "".join(re.escape(char) for char in sorted(others) if _LETTER.match(char))
    return re.compile(rf"[ {_SPACE}]*(?:[^\W\d_{letters}]+|(?:[^\w {_SPACE}]|[\d_{letters}])+)|[ {_SPACE}]+")


class PieceEncoder:
    """Encodes texts with a SentencePiece model file, and decodes ids."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            model = file.read()
        self.decode = SentencePieceProcessor(model_proto=model).decode
        # Where a message repeats a field, the later values hold.
        self._plain = plain = SentencePieceProcessor(model_proto=model + _PLAIN_NORMALISER)
        self.normaliser = normaliser_of(model)
        numbers = range(plain.vocab_size())
        names = [plain.id_to_piece(number) for number in numbers]
        self._sizes = np.array([1 if plain.is_byte(number) else len(names[number].encode()) for number in numbers], np.int32)
        # Without pieces for bytes, neighbouring unknown characters share an id across words.
        self._by_word = any(map(plain.is_byte, numbers)) and not any(_SPACE in name.lstrip(_SPACE) for name in names)
        self._pattern = word_pattern([name for number, name in zip(numbers, names) if not plain.is_byte(number)])
        self._words: dict[str, bytes] = {}
        self._max_words = max_words

    def encode(self, texts: list[str | None]) -> list[Encoded]:
        """The pieces of whole texts; null and empty ones have none."""
        normal = [self.normaliser.apply((text or "").encode()) for text in texts]
        if not self._by_word:
            return [self._projected(*self._whole(text), alignment) for text, alignment in normal]
        words = [self._pattern.findall(text.decode()) for text, _ in normal]
        known = self._words
        if len(known) > self._max_words:
            known.clear()
        new = list({word for found in words for word in found if word not in known})
        for word, ids in zip(new, self._plain.encode(new, num_threads=1)):
            known[word] = array("i", ids).tobytes()
        found = [np.frombuffer(b"".join([known[word] for word in text]), np.int32) for text in words]
        return [self._projected(ids, self._ends(ids, text), alignment) for ids, (text, alignment) in zip(found, normal)]

    def _whole(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        pieces = self._plain.encode(text.decode(), return_type="proto").pieces
        return np.array([piece.id for piece in pieces], np.int32), np.array([piece.end for piece in pieces], np.int32)

    def _ends(self, ids: np.ndarray, text: bytes) -> np.ndarray:
        """Where pieces end in the text.  Of the ids for a character's bytes, only the last reaches its end."""
        data = np.frombuffer(text + b" ", np.uint8)
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        # Pieces write a space as a mark of several bytes.
        marked = characters + (len(_SPACE.encode()) - 1) * (np.cumsum(data == 32) - (data == 32))[characters]
        return characters[np.searchsorted(marked, np.cumsum(self._sizes[ids]), side="right") - 1]

    def _projected(self, ids: np.ndarray, ends: np.ndarray, alignment: np.ndarray | None) -> Encoded:
        places = np.concatenate([np.zeros(1, np.int64), ends])
        if alignment is None:
            return Encoded(ids, np.maximum(places - self.normaliser.add_prefix, 0).astype(np.int32))
        return Encoded(ids, alignment[places])


def normaliser_of(model: bytes) -> Normaliser:
    """The normaliser that a serialised model describes."""
    rules = dict(_fields(b"".join(value for field, value in _fields(model) if field == 3)))
    return Normaliser(CharacterMap(rules.get(2, b"")), bool(rules.get(3, 1)), bool(rules.get(4, 1)))


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker for the model file ``path``."""
    return PieceEncoder(path)


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``piece_ids`` and ``bounds`` of every text, without begin or end ids.

    Piece ``i`` was read from the bytes ``bounds[i]`` to ``bounds[i + 1]`` of the
    UTF-8 text.  A character without a piece becomes one id for each of its
    bytes, of which the last spans it.

    Null and empty texts have no pieces and the single bound 0.  Repeated rows
    and rows without an id are encoded like any other; an empty table gives an
    empty result; other columns are ignored.
    """
    path = model_path or default_model()
    numbers = pa.list_(pa.int32())
    schema = pa.schema({"id": pa.int64(), "piece_ids": numbers, "bounds": numbers})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(path)
        for rows in (batch.slice(start, _TEXTS) for batch in batches for start in range(0, len(batch), _TEXTS)):
            found = pieces.encode(rows.column("content").to_pylist())
            columns = (pa.array([row[i] for row in found], numbers) for i in (0, 1))
            yield pa.record_batch([rows.column("id"), *columns], schema=schema)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("content"))
    return texts.mapInArrow(encode, "id long, piece_ids array<int>, bounds array<int>")


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that the model's decoder makes of ``piece_ids``; null of null."""
    path = model_path or default_model()

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        decode = encoder(path).decode
        # One text at a time, since lists of numbers take many times their size in the table.
        return pa.array((decode(row.as_py()) if row.is_valid else None for row in ids), pa.string())

    return encoded.withColumn("decoded", decoded("piece_ids"))
