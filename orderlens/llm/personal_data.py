"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns catch well-formed cases. A semi-Markov conditional random field adds others,
such as phone numbers without a plus sign: it looks at whole candidate strings, not single
words, and dynamic programming chooses the boundaries and kinds of all entities of a passage
together. It learns from what the patterns find.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count, islice
from math import exp, inf, log

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.common import id_and_text, sampled_texts

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS = 1500
SAMPLE_PASSAGES = 50
SHAPES = 20_000
MAX_PIECES = 14
MIN_DIGITS = 7
EPOCHS = 6

_SIGN = re.compile(r"[0-9@]")
_PASSAGE = re.compile(r"\S+(?: \S*[0-9@]\S*)*")
_PIECE = re.compile(r"[^\W_]+|\s|.", re.S)
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SHAPE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZbcdefghijklmnopqrstuvwxyz123456789", "a" * 51 + "0" * 9)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Matches of the e-mail pattern, looked for only around each ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            done = match.end()
            yield start, 0, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed cases by pattern: leftmost and non-overlapping within each kind, sorted."""
    if not _SIGN.search(text):
        return []
    spans = list(_emails(text))
    for match in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def passages(text: str) -> Iterator[tuple[int, str]]:
    """Runs of neighbouring words with a digit or ``@`` that could hold personal data."""
    found = _SIGN.search(text)
    while found:
        start = found.start()
        while start and not text[start - 1].isspace():
            start -= 1
        passage = _PASSAGE.match(text, start)
        if "@" in passage[0] or len(_digits(passage[0])) >= MIN_DIGITS:
            yield start, passage[0]
        found = _SIGN.search(text, passage.end())


def _features(span: str, before: str, after: str) -> list[str]:
    """Features of a whole candidate; ``before`` and ``after`` are the characters next to it."""
    digits = _digits(span)
    letters = any(c.isalpha() for c in span)
    groups = re.split(r"[^0-9]+", span.strip("+()"))
    n = len(digits)
    found = ["any", "cut before" if before.isalnum() or before in "@+._-" and before else "",
             "cut after" if after.isalnum() or after == "@" else "", "letters" if letters else "no letters"]
    if "@" in span:
        name, _, domain = span.partition("@")
        found += ["at sign", "domain" if "." in domain.strip(".") else "no domain", "name" if name else "no name"]
    else:
        found.append(f"digits {'7-9' if n < 10 else '10-13' if n < 14 else '14-19' if n < 20 else '20+'}")
        if not letters:
            dotted = span.count(".") == 3 and len(groups) == 4 and all(0 < len(g) <= 3 for g in groups)
            found.append("dotted quad" if dotted else "one number" if len(groups) == 1 else
                         "even groups" if len({len(g) for g in groups}) == 1 else "uneven groups")
            found.append("long and grouped" if n >= 14 and len(groups) > 1 else "")
    if not (span[0].isalnum() or span[0] in "+(") or not span[-1].isalnum():
        found.append("odd edge")
    return [f for f in found if f]


def _starts(passage: str) -> Iterator[list[tuple[int, int, int]]]:
    """For each piece the candidates that begin with it: end piece, start and end character.

    Only a window of ``MAX_PIECES`` pieces is held, however long the passage is.
    """
    pieces, window = _PIECE.finditer(passage), deque()
    for first in count():
        window.extend((piece[0], piece.end(), len(_digits(piece[0]))) for piece in islice(pieces, MAX_PIECES - len(window)))
        if not window:
            return
        start, digits, at, found = window[0][1] - len(window[0][0]), 0, False, []
        for last, (piece, end, more) in enumerate(window, first + 1):
            digits, at = digits + more, at or piece == "@"
            if piece.isspace():
                if last == first + 1:
                    break
            elif at or digits >= MIN_DIGITS:
                found.append((last, start, end))
        yield found
        window.popleft()


def _candidates(passage: str) -> tuple[int, list[tuple[int, int, int, int, list[str]]]]:
    """Number of pieces, and candidates: first and end piece, start and end character, features."""
    starts = list(_starts(passage))
    return len(starts), [
        (first, last, start, end, _features(passage[start:end], passage[start - 1:start] if start else "", passage[end:end + 1]))
        for first, found in enumerate(starts) for last, start, end in found]


Weights = dict[str, list[float]]


def _scores(candidates, weights: Weights) -> list[list[float]]:
    none = [0.0] * len(KINDS)
    return [[sum(column) for column in zip(*(weights.get(f, none) for f in c[4]))] for c in candidates]


BestKind = Callable[[str, str, str], tuple[float, int]]


def best_kind(weights: Weights) -> BestKind:
    """Score and number of the best kind for a candidate and the characters next to it, remembered for equal ones."""
    @lru_cache(maxsize=SHAPES)
    def best(span: str, before: str, after: str) -> tuple[float, int]:
        scores, = _scores([(0, 0, 0, 0, _features(span, before, after))], weights)
        kind = max(range(len(KINDS)), key=scores.__getitem__)
        return scores[kind], kind

    return best


def decode(passage: str, score: BestKind) -> list[Span]:
    """The best set of non-overlapping entities; ties go to fewer entities."""
    # Features only tell digits from letters, so candidates of one shape are scored once.
    shape = passage.translate(_SHAPE)
    best, back, here = {}, {}, 0.0
    place = 0
    for place, found in enumerate(_starts(passage), 1):
        for last, start, end in found:
            value, kind = score(shape[start:end], shape[start - 1:start] if start else "", shape[end:end + 1])
            if here + value > best.get(last, -inf):
                best[last], back[last] = here + value, (place - 1, (start, kind, end))
        reached = best.pop(place, -inf)
        if reached > here:
            here = reached
        else:
            back.pop(place, None)
    spans = []
    while back and place:
        place, span = back.get(place, (place - 1, None))
        if span:
            spans.append(span)
    return spans[::-1]


def _add(a: float, b: float) -> float:
    high, low = max(a, b), min(a, b)
    return high + log(1 + exp(low - high))


def fit(samples: list[tuple[str, list[Span]]], epochs: int = EPOCHS, rate: float = 0.3, penalty: float = 0.01) -> Weights:
    """Maximum-likelihood weights by stochastic gradient ascent over passages and their entities."""
    weights: Weights = {}
    prepared = [(*_candidates(passage), set(spans)) for passage, spans in samples]
    for epoch in range(epochs):
        for n, candidates, gold in prepared:
            if not candidates:
                continue
            scores = _scores(candidates, weights)
            starting: dict[int, list[int]] = {}
            ending: dict[int, list[int]] = {}
            for c, candidate in enumerate(candidates):
                starting.setdefault(candidate[0], []).append(c)
                ending.setdefault(candidate[1], []).append(c)
            ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1]
                for c in ending.get(j, ()):
                    for score in scores[c]:
                        ahead[j] = _add(ahead[j], ahead[candidates[c][0]] + score)
            for j in range(n - 1, -1, -1):
                behind[j] = behind[j + 1]
                for c in starting.get(j, ()):
                    for score in scores[c]:
                        behind[j] = _add(behind[j], behind[candidates[c][1]] + score)
            step = rate / (1 + epoch)
            for (i, j, start, end, features), own in zip(candidates, scores):
                for kind, score in enumerate(own):
                    slope = ((start, kind, end) in gold) - exp(ahead[i] + score + behind[j] - ahead[n])
                    if abs(slope) > 1e-3:
                        for f in features:
                            row = weights.setdefault(f, [0.0] * len(KINDS))
                            row[kind] += step * (slope - penalty * row[kind])
    return weights


def train(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Weights:
    """Learn from the passages of at most ``documents`` texts that hold a digit or ``@``.

    What the patterns find is an entity of its kind. A number that looks like a card but
    fails the check digit says nothing either way, so passages with one are left out. A text gives
    its first ``SAMPLE_PASSAGES`` passages of less than 200 characters.
    """
    def short(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                some = list(islice((passage for _, passage in passages(text.as_py()) if len(passage) < 200), SAMPLE_PASSAGES))
                yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()] * len(some), pa.int64()), pa.array(some, pa.string())],
                                                 names=["doc_id", "passage"])

    some = sampled_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")),
                         F.col("text").rlike("[0-9]{7}|@|[0-9][ .()-]+[0-9]"), documents)
    found = some.mapInArrow(short, "doc_id long, passage string").groupBy("passage").agg(F.min("doc_id").alias("doc_id"))
    samples = []
    for passage in found.orderBy(F.xxhash64("doc_id"), "passage").toArrow()["passage"].to_pylist():
        spans = pattern_spans(passage)
        rest = passage
        for start, _, end in spans:
            rest = rest[:start] + " " * (end - start) + rest[end:]
        if not re.search(r"(?<![0-9])[0-9]{14,19}(?![0-9])", rest):
            samples.append((passage, spans))
    return fit(samples)


def find(text: str, score: BestKind) -> tuple[list[Span], list[Span]]:
    """Spans by pattern, and those together with the model's own that overlap none of them."""
    known = pattern_spans(text)
    added = [(offset + start, kind, offset + end) for offset, passage in passages(text)
             for start, kind, end in decode(passage, score)]
    taken = iter(known)
    free, current, reach = [], next(taken, None), -1
    for span in added:  # both lists are sorted by start
        while current and current[0] < span[2]:
            reach, current = max(reach, current[2]), next(taken, None)
        if reach <= span[0]:
            free.append(span)
    return known, sorted(known + free)


def spans_text(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, separated by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame, weights: Weights) -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id``, the number of pattern matches of each kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``known`` (their places as text) and ``spans`` (all places).
    Places are code points, the end exclusive. Null counts as empty; repeated rows are each
    returned; other columns are ignored; an empty table gives an empty result.
    """
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "known", "spans"]

    def compute(batches):
        score = best_kind(weights)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                known, spans = find(text.as_py(), score)
                rows.append((*(sum(s[1] == kind for s in known) for kind in range(len(KINDS))), spans_text(known), spans_text(spans)))
            columns = list(zip(*rows)) or [()] * (len(names) - 1)
            types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], names=names)

    return id_and_text(docs.withColumn("doc_id", F.col("doc_id").cast("long"))).mapInArrow(
        compute, ", ".join(["doc_id long", *(f"n_{kind} long" for kind in KINDS), "known string", "spans string"]))
