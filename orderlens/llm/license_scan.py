"""Find the licences that texts name, and how far they restrict the use of a text.

Texts are reduced to words. One Aho-Corasick automaton finds all notice phrases and all
identifier tags in a block of texts at once. The licence expression behind a tag, such as
``(MIT OR GPL-2.0-only) AND CC-BY-4.0``, is parsed by the shunting-yard algorithm: of licences
joined by ``or`` the least restrictive counts, of those joined by ``and`` the most restrictive,
and an exception added by ``with`` leaves a licence no stricter than a weak copyleft.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orderlens.llm.common import id_and_text, slices, word_array

# Words are runs of digits, letters and all characters beyond ASCII.
WORD_BYTES = np.array([chr(byte).isalnum() or byte >= 128 for byte in range(256)])

# Phrases whose places are always reported, and the licences they name.
KNOWN_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# More wordings of notices. Where one lies within a longer one, only the longer one counts.
NOTICE_PHRASES = {
    "apache license": "apache",
    "bsd license": "bsd",
    "isc license": "isc",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
}
# A licence expression follows these words.
TAGS = ("spdx license identifier", "license expression")

# How far the licences of each family restrict the use of a text: 0 not at all, 1 entirely.
WEAK_COPYLEFT = 0.3
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "isc": 0.1, "bsd": 0.1, "apache": 0.1, "zlib": 0.1, "cc-by": 0.1,
    "mpl": WEAK_COPYLEFT, "epl": WEAK_COPYLEFT, "lgpl": WEAK_COPYLEFT,
    "gpl": 0.5, "cc-by-sa": 0.5, "agpl": 0.6,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9,
}
UNKNOWN_RESTRICTION = 1.0  # nobody has checked what an unknown licence allows

SEPARATOR = re.compile(rb"[\"']?[ \t]*[:=]?[ \t]*[\"']?")
TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
BINDING = {"or": 1, "and": 2, "with": 3}


def licence_label(identifier: str) -> str:
    """Label of a licence identifier: ``Apache-2.0`` is ``apache-2``, ``CC-BY-SA-4.0`` is ``cc-by-sa``."""
    label = re.sub(r"(-only|-or-later|\+|\.)$", "", identifier.lower())
    return re.sub(r"-[0-9.]+$", "", label) if label.startswith("cc") else re.sub(r"\.0$", "", label)


def restriction(label: str) -> float:
    """How far a licence restricts use, by the longest family name that its label starts with."""
    while label not in RESTRICTION and "-" in label:
        label = label.rpartition("-")[0]
    return RESTRICTION.get(label, UNKNOWN_RESTRICTION)


def read_expression(data: bytes, start: int) -> tuple[list[str], float] | None:
    """Labels in the licence expression that begins at ``start``, and its restriction.

    The expression ends at the line's end or before the first token that can't continue it.
    Parentheses that are left open close there, and an operator without a right side is dropped.
    """
    values, waiting, labels = [], [], []

    def close(binding: int) -> None:
        while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= binding:
            operator, right, left = waiting.pop(), values.pop(), values.pop()
            values.append({"or": min, "and": max, "with": lambda a, _: min(a, WEAK_COPYLEFT)}[operator](left, right))

    after_value = False
    while found := TOKEN.match(data, start):
        token = found[1].decode()
        operator = token.lower() if token.lower() in BINDING else None
        if not after_value:
            if operator or token == ")":
                break
            if token == "(":
                waiting.append(token)
            else:
                label = licence_label(token)
                if not (waiting and waiting[-1] == "with"):
                    labels.append(label)
                values.append(restriction(label))
                after_value = True
        elif operator:
            close(BINDING[operator])
            waiting.append(operator)
            after_value = False
        elif token == ")" and "(" in waiting:
            close(0)
            waiting.pop()
        else:
            break
        start = found.end()
    while waiting and not after_value:  # the last operator has no right side
        after_value = waiting.pop() != "("
    while waiting:
        close(0)
        if waiting:
            waiting.pop()
    return (labels, values[0]) if values else None


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    """All phrases and tags between spaces, each with its number of words, its label and its kind."""
    words = ahocorasick.Automaton()
    for kind, phrases in (("notice", NOTICE_PHRASES), ("known", KNOWN_PHRASES), ("tag", dict.fromkeys(TAGS, ""))):
        for phrase, label in phrases.items():
            words.add_word(f" {phrase} ", (phrase.count(" ") + 1, label, kind))
    words.make_automaton()
    return words


def find_places(texts: pa.Array) -> tuple[np.ndarray, list[tuple[int, int, int, str, str]]]:
    """Number of words of each text, and all phrases and tags: text, first word, words, label and kind."""
    words, bounds = word_array(texts, lower=True, members=WORD_BYTES)
    _, starts, letters = words.buffers()
    starts = np.frombuffer(starts, np.int64)[:len(words) + 1]
    letters = np.frombuffer(letters, np.uint8) if starts[-1] else np.zeros(0, np.uint8)
    # All words in one line, with a space before each and at the end.
    line = np.full(len(letters) + len(words) + 1, 32, dtype=np.uint8)
    line[np.arange(len(letters)) + np.repeat(np.arange(1, len(words) + 1), np.diff(starts))] = letters
    spaces = starts + np.arange(len(words) + 1)
    found = list(automaton().iter(line.tobytes().decode("latin-1")))
    end = np.searchsorted(spaces, np.array([at for at, _ in found], dtype=np.int64))
    start = end - np.array([size for _, (size, *_) in found], dtype=np.int64)
    text = np.searchsorted(bounds, start, side="right") - 1
    return np.diff(bounds), [
        (t, first, *what) for t, first, within, (_, what)
        in zip(text.tolist(), (start - bounds[text]).tolist(), (end <= bounds[text + 1]).tolist(), found) if within]


def read_tags(text: str, words: list[int]) -> list[tuple[int, list[str], float]]:
    """The expressions that follow the given words of a text: word, labels and restriction of each."""
    data = text.encode()
    member = np.append(WORD_BYTES[np.frombuffer(data, np.uint8)], False)
    ends = np.flatnonzero(member[:-1] & ~member[1:]) + 1
    found = [(word, read_expression(data, SEPARATOR.match(data, int(ends[word])).end()))
             for word in words]
    return [(word, *expression) for word, expression in found if expression]


def scan_texts(texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[str, int, bool]]], list[float]]:
    """Number of words, the notices (label, word, whether from a known phrase) and the restriction of each text."""
    n_words, places = find_places(texts)
    notices, strictest, tags = [[] for _ in n_words], [0.0] * len(n_words), {}
    reach = (-1, 0)
    for text, first, size, label, kind in sorted(places, key=lambda place: (place[0], place[1], -place[2])):
        within_longer = (text, first + size) <= reach
        reach = max(reach, (text, first + size))
        if kind == "tag":
            tags.setdefault(text, []).append(first + size - 1)
        elif kind == "known" or not within_longer:
            notices[text].append((label, first, kind == "known"))
            strictest[text] = max(strictest[text], restriction(label))
    for text, words in tags.items():
        for word, labels, strict in read_tags(texts[text].as_py(), words):
            notices[text] += [(label, word, False) for label in labels]
            strictest[text] = max(strictest[text], strict)
    return n_words, notices, strictest


def find_licences(docs: DataFrame) -> DataFrame:
    """All licences that every whole text names.

    Returns ``doc_id``, ``n_words``, ``notices`` (``label``, ``word`` where the phrase or the tag's
    last word is, counted from 0, and ``known`` for places of ``KNOWN_PHRASES``) and
    ``restriction``: 0 for texts that name no licence or may be used freely, 1 for texts that may
    not be used; all licences of a text apply together. Null, empty and wordless texts have no
    words and no notices. Repeated rows each give a row, other columns are ignored, and an empty
    table gives an empty result.
    """
    def compute(batches):
        for batch in batches:
            for part in slices(batch):
                n_words, notices, strictest = scan_texts(part.column("text"))
                flat = [notice for text in notices for notice in text]
                fields = [pa.array([notice[i] for notice in flat], kind)
                          for i, kind in enumerate((pa.string(), pa.int64(), pa.bool_()))]
                edges = np.concatenate([[0], np.cumsum([len(text) for text in notices])])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(fields, ["label", "word", "known"])),
                     pa.array(strictest, pa.float64())], names=["doc_id", "n_words", "notices", "restriction"])

    return id_and_text(docs.withColumn("doc_id", F.col("doc_id").cast("long"))).mapInArrow(
        compute, "doc_id long, n_words long, notices array<struct<label string, word long, known boolean>>, restriction double")


def label_list(notices: Column) -> Column:
    """The distinct labels of notices, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda notice: notice.label))), ",")
