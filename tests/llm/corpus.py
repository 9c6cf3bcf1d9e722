"""Small tables of invented texts for the tests of corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size int, words string"
SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve wi xo zu".split()


def invented_words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(count)]


def sentences(seed: int, count: int, length: int = 10) -> list[str]:
    words = invented_words(seed, count * length)
    return [" ".join(words[i : i + length]).capitalize() + "." for i in range(0, len(words), length)]


def table(spark, texts, sources=None, langs=None, first_id=0):
    """A documents table with columns whose names operators use inside."""
    rows = [
        (first_id + i, text, langs[i] if langs else None, sources[i] if sources else None, None, 7, 7, "x")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


#: Texts that operators must survive: none, empty, blank, one word, no letters, odd white space, very long.
ODD_TEXTS = [None, "", " \n\t ", "word", "12 34 ...", "a\x0bb c  d\n\ne ", "lang " * 30_000, "é" * 5_000, "word"]
