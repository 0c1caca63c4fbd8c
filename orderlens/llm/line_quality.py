"""Document quality from labelled lines.

Every line of a text is marked content or boilerplate by a linear-chain conditional
random field: the features of a line and the mark of its neighbour decide together, and
Viterbi decoding picks the most likely marks for the whole text. A document is kept when
enough of its words lie in content lines and it passes two fixed rules on length and
repetition.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.common import id_and_text, slices, split_words, text_bytes

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
MIN_CONTENT_SHARE = 0.5
SAMPLE_PER_CLASS = 1000
SAMPLE_LINES = 200
SAMPLE_CHARACTERS = 20_000
SAME_MARK = 1.0
SYMBOLS = b"#*$%&|<>"

# Upper edges of the bins that turn a line's measures into features; a last bin is open.
BINS = {
    "symbols per letter": (0.001, 0.02, 0.05, 0.1, 0.3),
    "share of capitals among letters": (0.001, 0.05, 0.1, 0.3, 0.6, 0.9),
    "share of digits": (0.001, 0.05, 0.2, 0.5),
    "exclamation marks per word": (0.001, 0.1, 0.5),
    "letters per word": (2.0, 3.0, 4.0, 6.0, 9.0, 14.0),
    "words": (1.5, 3.5, 8.5, 20.5),
    "share of words seen earlier in the line": (0.01, 0.3, 0.6, 0.9),
    "repeats an earlier line": (0.5,),
}
N_FEATURES = sum(len(edges) + 1 for edges in BINS.values())


class Lines(NamedTuple):
    """Lines of many texts: their words, the text each belongs to, and the features that are set."""

    words: np.ndarray
    text: np.ndarray
    repeats: np.ndarray
    features: np.ndarray


class Crf(NamedTuple):
    """Weight of content against boilerplate per feature, and of equal marks on neighbouring lines."""

    weights: np.ndarray
    same: float


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every element that occurs at least twice, and every one after its first."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return np.stack([twice | later, later])


def read_lines(texts: pa.Array) -> Lines:
    """Split texts at line feeds and measure every line."""
    data, offsets = text_bytes(texts)
    feeds = np.flatnonzero(data == 10)
    # Every text has one line more than it has line feeds.
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    text = np.repeat(np.arange(len(texts)), _sums(data == 10, offsets) + 1)
    edges = np.append(starts - np.searchsorted(feeds, starts), len(data) - len(feeds)).astype(np.int64)
    data = data[data != 10]
    lines = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    words = split_words(lines)
    n_words = np.diff(words.bounds)
    code = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    repeats = _repeated(text * (len(starts) + 1) + code)[1] & (n_words > 0)

    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 0xC3)
    capital = (data >= 65) & (data <= 90)
    letters = np.maximum(_sums(letter, edges), 1)
    length = np.maximum(np.diff(edges), 1)
    line_of_word = np.repeat(np.arange(len(n_words)), n_words)
    seen = _repeated(line_of_word * (len(words.distinct) + 1) + words.codes)[1]
    some = np.maximum(n_words, 1)
    measures = [
        _sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), edges) / letters,
        _sums(capital, edges) / letters,
        _sums((data >= 48) & (data <= 57), edges) / length,
        _sums(data == 33, edges) / some,
        letters / some,
        n_words,
        _sums(seen, words.bounds) / some,
        repeats,
    ]
    base, features = 0, []
    for measure, bins in zip(measures, BINS.values(), strict=True):
        features.append(base + np.searchsorted(bins, measure))
        base += len(bins) + 1
    return Lines(n_words, text, repeats, np.stack(features, axis=1))


def _by_step(text: np.ndarray) -> list[np.ndarray]:
    """Line numbers by their position in their text: all first lines, all second lines, and so on."""
    first = np.concatenate([[0], np.flatnonzero(np.diff(text)) + 1]) if len(text) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(text)))
    position = np.arange(len(text)) - np.repeat(first, counts)
    order = np.argsort(position, kind="stable")
    return np.split(order, np.cumsum(np.bincount(position))[:-1]) if len(text) else []


def content_lines(lines: Lines, model: Crf) -> np.ndarray:
    """Viterbi decoding over the two marks, for all texts at once: true for content.

    With two marks, what matters at each line is only by how much the best path ending in
    content beats the best path ending in boilerplate.
    """
    score = model.weights[lines.features].sum(axis=1)
    lead, steps = score.copy(), _by_step(lines.text)
    for now in steps[1:]:
        lead[now] += np.clip(lead[now - 1], -model.same, model.same)
    content = lead > 0
    content[lead == 0] = True
    for now in reversed(steps[1:]):  # the mark of the line before, given this line's mark
        content[now - 1] = lead[now - 1] + np.where(content[now], model.same, -model.same) >= 0
    return content


def fit(lines: Lines, content: np.ndarray, same: float = SAME_MARK, steps: int = 400, rate: float = 0.5,
        penalty: float = 1e-4) -> Crf:
    """Maximum-likelihood weights by gradient ascent, with marginals from the forward-backward recursion.

    The weight of equal neighbours is given: labels of whole documents never change within
    a text, so nothing could be learned from them about how often the marks do.
    """
    weights = np.zeros(N_FEATURES)
    if not len(content):
        return Crf(weights, same)
    order, n = _by_step(lines.text), len(content)
    squares = np.full(N_FEATURES, 1e-8)

    def passed(x):  # log ratio of both marks after one link
        return np.logaddexp(x + same, 0) - np.logaddexp(x, same)

    for _ in range(steps):
        score = weights[lines.features].sum(axis=1)
        ahead, behind = score.copy(), np.zeros(n)
        for now in order[1:]:
            ahead[now] += passed(ahead[now - 1])
        for now in reversed(order[1:]):
            behind[now - 1] = passed(behind[now] + score[now])
        likely = 1 / (1 + np.exp(-np.clip(ahead + behind, -50, 50)))
        slope = np.bincount(lines.features.ravel(), np.repeat(content - likely, lines.features.shape[1]),
                            minlength=N_FEATURES) / n - penalty * weights
        squares += slope ** 2
        weights = weights + rate * slope / np.sqrt(squares)
    return Crf(weights, same)


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Crf:
    """Fit the line model on labelled documents, ``per_class`` good and as many bad ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Lines carry the label of
    their document, which gives ``SAMPLE_LINES`` lines or ``SAMPLE_CHARACTERS`` characters at most to learn from. Without documents of both classes no line counts as boilerplate.
    """
    ids = None
    for quality in (0, 1):
        some = labels.where(F.col("quality") == quality).select("doc_id", "quality").distinct().orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(per_class)
        ids = some if ids is None else ids.union(some)
    learned = F.substring(F.substring_index("text", "\n", SAMPLE_LINES), 1, SAMPLE_CHARACTERS)
    chosen = id_and_text(docs).join(F.broadcast(ids), "doc_id").withColumn("text", learned).toArrow().combine_chunks()
    if len(chosen) == 0 or len(chosen["quality"].unique()) < 2:
        return Crf(np.zeros(N_FEATURES), 0.0)
    lines = read_lines(chosen["text"].combine_chunks())
    return fit(lines, chosen["quality"].to_numpy()[lines.text].astype(bool))


OUTPUT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, content_share double, n_lines long, n_content_lines long")


def measure(texts: pa.Array, model: Crf) -> list[np.ndarray]:
    """The columns of ``OUTPUT`` after doc_id."""
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    n_symbols = _sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets)

    # Three-word windows as exact codes: a pair of words, then the pair and the third word, then the text.
    size, text = len(words.distinct) + 1, np.repeat(np.arange(len(texts)), n_words)
    inside = np.flatnonzero(text[2:] == text[:-2])
    _, pair = np.unique(words.codes[inside] * size + words.codes[inside + 1], return_inverse=True)
    _, window = np.unique(pair * size + words.codes[inside + 2], return_inverse=True)
    again = inside[_repeated(window * (len(texts) + 1) + text[inside])[0]] if len(inside) else inside
    covered = np.zeros(len(text), bool)
    for k in range(3):
        covered[again + k] = True
    n_repeat = _sums(covered, words.bounds)

    lines = read_lines(texts)
    content = content_lines(lines, model)
    count = lambda values: np.bincount(lines.text, values, minlength=len(texts)).astype(np.int64)
    share = count(lines.words * content) / np.maximum(n_words, 1)
    failed = (n_words < MIN_WORDS) | (n_repeat > MAX_REPEAT_SHARE * n_words)
    return [n_words, _sums(solid & ((data & 0xC0) != 0x80), offsets), n_symbols, count(lines.repeats), n_repeat, failed,
            ~failed & (share >= MIN_CONTENT_SHARE), share, count(np.ones(len(lines.text))), count(content)]


def quality(docs: DataFrame, model: Crf) -> DataFrame:
    """Measures and verdict for every whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters among
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words covered by three-word windows that occur twice or more),
    ``base_failed`` (under ``MIN_WORDS`` words, or more than half of them repeated),
    ``kept`` (passed, and at least ``MIN_CONTENT_SHARE`` of the words lie in content
    lines), ``content_share``, ``n_lines``, ``n_content_lines``. Null counts as empty and
    fails; repeated rows are each returned; other columns are ignored; an empty table gives an empty result.
    """
    def compute(batches):
        for batch in batches:
            for part in slices(batch):
                columns = measure(part.column("text"), model)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)],
                                                 names=[field.split()[0] for field in OUTPUT.split(", ")])

    return id_and_text(docs.withColumn("doc_id", F.col("doc_id").cast("long"))).mapInArrow(compute, OUTPUT)
