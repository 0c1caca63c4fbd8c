"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

WORDS = "the of and river stone window morning paper garden bridge yellow winter music letter kitchen".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, bits long, word string"


def prose(seed: int, n: int = 60, words=WORDS) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",\n"]) for _ in range(n))


def documents(spark, texts, langs=None, sources=None):
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else "a", None if t is None else len(t), 7, 7, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
