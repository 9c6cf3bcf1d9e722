"""Token ids of texts, with repeated words encoded once.

A byte-level BPE vocabulary splits a text into words before it merges, so a
word has the same ids wherever it stands.  ``TokenEncoder`` cuts texts at
places where the vocabulary always splits, and keeps the ids of the parts.
Most parts have been seen before, which makes encoding several times faster
than handing over whole texts and leaves the ids as they are.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: White space by any definition.  A space before other characters starts a part.
_WHITE = r"\s\x85\x1c-\x1f"
_PART_START = re.compile(rf"(?= [^{_WHITE}])")
#: A space beside other white space, where a plain split at spaces would cut too often.
_CLOSE_SPACES = re.compile(rf" [{_WHITE}]")
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Between a letter and a sign or line end, a stop and a line end, a line end and a letter.
_WORD_END = re.compile(rf"(?<=[{_LETTER}])(?=[!-/:-@\[-`{{}}~\n])|(?<=[.,])(?=\n)|(?<=[^{_WHITE}]\n)(?=[{_LETTER}])")
_PLAIN_WORD = re.compile(rf" ?[{_LETTER}]+")
#: Byte-level vocabularies write a byte that has no visible Latin-1 character as one from 256 on.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_MARKS = {byte: 256 + place for place, byte in enumerate(_HIDDEN_BYTES)}
_SPACE_MARK = chr(_BYTE_MARKS[32])
#: Parts and words that a Python worker keeps: about 150 MB.
MAX_PARTS = 800_000

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _marked(word: str) -> str:
    """``word`` as a byte-level vocabulary writes it, one character for each byte."""
    return word.encode().decode("latin-1").translate(_BYTE_MARKS)


class _Ids(dict):
    """Ids of parts and words by their text; finds those that are missing."""

    def __init__(self, tokenizer):
        super().__init__()
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize

    def __missing__(self, part: str) -> bytes:
        if _PLAIN_WORD.fullmatch(part):
            marked = part.replace(" ", _SPACE_MARK) if part.isascii() else _marked(part)
            found = array("I", [token.id for token in self._merge(marked)]).tobytes()
        else:
            words = _WORD_END.split(part)
            if len(words) > 1:
                found = b"".join([self[word] for word in words])
            else:
                found = array("I", self._encode(part, add_special_tokens=False).ids).tobytes()
        self[part] = found
        return found


class TokenEncoder:
    """Encodes texts with a byte-level BPE tokenizer file."""

    def __init__(self, path: str, max_parts: int = MAX_PARTS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._ids = _Ids(Tokenizer.from_file(path))
        self._max_parts = max_parts

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text as unsigned 32-bit integers; null has none."""
        if not text:
            return np.empty(0, dtype="<u4")
        ids = self._ids
        if len(ids) > self._max_parts:
            ids.clear()
        if text.endswith(" ") or _CLOSE_SPACES.search(text):
            parts = _PART_START.split(text)
        else:
            parts = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        return np.frombuffer(b"".join([ids[part] for part in parts]), dtype="<u4")


@lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """The encoder of this Python worker for the tokenizer file ``path``."""
    return TokenEncoder(path)
