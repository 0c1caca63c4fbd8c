"""Encode texts as SentencePiece pieces, with the n best segmentations, and decode them.

All ways to cut a text into pieces form a lattice. Viterbi's forward pass gives the score of
the best way to reach every position. Going back from the end, these scores are exact
estimates of what is left, so an A* search meets the segmentations in order of their score.

No piece has a line feed, or a space after another character, so the lattice of a text is a
chain of small ones, each a word with the spaces before it. Equal words are solved once per block of text,
side by side in NumPy. The forward pass also tells how much the second-best way through a
word costs, so the search only needs the words where a text can lose least.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.common import id_and_text, slices, text_bytes

N_BEST = 2
BLOCK_BYTES = 1_000_000
ZIPF_OFFSET = 2.7
BYTE_PENALTY = 5.0
MARK = "▁"  # stands for a space in piece files


class Vocabulary(NamedTuple):
    """Pieces as a trie of bytes: sorted ``node * 256 + byte`` keys, children, and a piece id per node (or -1).

    ``near`` has the children of the root and of its children by key, 0 where there is none.
    """

    near: np.ndarray
    keys: np.ndarray
    children: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    texts: list[bytes]


class Lattice(NamedTuple):
    """Words in one vector of bytes: where each starts and ends, the best score at every position
    within its word, all edges sorted by their end, and the best edge into every position."""

    starts: np.ndarray
    ends: np.ndarray
    best: np.ndarray
    edge_start: np.ndarray
    edge_id: np.ndarray
    first_edge: np.ndarray
    back: np.ndarray


def vocabulary(model: bytes) -> Vocabulary:
    """Read a model file that has byte pieces.

    The file of a merge-based model ranks its pieces instead of giving probabilities; ranks are
    turned into probabilities by the law of Zipf and Mandelbrot. Bytes cost more than any piece.
    """
    file = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = file.get_piece_size()
    scores = np.array([file.get_score(i) for i in range(n)])
    texts, byte_ids = [b""] * n, np.zeros(256, dtype=np.int32)
    normal = np.zeros(n, dtype=bool)
    for i in range(n):
        piece = file.id_to_piece(i)
        if file.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            texts[i] = bytes([int(piece[1:-1], 16)])
        elif not (file.is_control(i) or file.is_unknown(i) or file.is_unused(i)):
            normal[i], texts[i] = True, piece.replace(MARK, " ").encode()
    if not byte_ids.any():
        raise ValueError("the model has no byte pieces, so it can't encode every text")
    if any(b" " in texts[i].lstrip(b" ") or b"\n" in texts[i] for i in np.flatnonzero(normal)):
        raise ValueError("the model has pieces that span words or lines")
    if (scores == np.round(scores)).all():
        rank = np.empty(normal.sum())
        rank[np.argsort(-scores[normal], kind="stable")] = np.arange(normal.sum())
        likely = 1 / (rank + ZIPF_OFFSET)
        scores[normal] = np.log(likely / likely.sum())
    scores[byte_ids] = scores[normal].min() - BYTE_PENALTY
    arcs, piece = {}, [-1]
    for i in np.flatnonzero(normal):
        if texts[i][0] not in arcs:
            arcs[texts[i][0]] = len(piece)
            piece.append(-1)
    near = np.zeros(len(piece) * 256, dtype=np.int64)
    for i in np.flatnonzero(normal):
        node = 0
        for byte in texts[i]:
            node = arcs.setdefault(node * 256 + byte, len(piece))
            if node == len(piece):
                piece.append(-1)
        piece[node] = int(i)
    keys = np.array(sorted(arcs))
    children = np.array([arcs[k] for k in keys.tolist()])
    near[keys[keys < len(near)]] = children[keys < len(near)]
    return Vocabulary(near, keys, children, np.array(piece), scores, byte_ids, texts)


def solve(data: np.ndarray, edges: np.ndarray, vocab: Vocabulary) -> Lattice:
    """Forward pass over many words at once; word i is ``data[edges[i]:edges[i + 1]]``."""
    lengths = np.diff(edges)
    # Word i has one position more than bytes: position = byte + i.
    shift = np.repeat(np.arange(len(lengths)), lengths)
    limit = np.repeat(edges[1:], lengths)
    at, node = np.arange(len(data)), np.zeros(len(data), dtype=np.int64)
    width = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
    at, node = at[width > 0], node[width > 0]
    spelled = np.zeros(len(data), bool)
    found, length = [], 0
    while len(at):
        key = node * 256 + data[at + length]
        if length < 2:
            child = vocab.near[key]
            hit = child > 0
            at, node = at[hit], child[hit]
        else:
            arc = np.minimum(np.searchsorted(vocab.keys, key), len(vocab.keys) - 1)
            hit = vocab.keys[arc] == key
            at, node = at[hit], vocab.children[arc[hit]]
        length += 1
        piece = vocab.piece[node]
        whole = piece >= 0
        start = at[whole]
        spelled[start[width[start] == length]] = True
        found.append((start + shift[start], start + shift[start] + length, piece[whole]))
        inside = at + length < limit[at]
        at, node = at[inside], node[inside]
    # Characters without a piece of their own can be spelled byte by byte.
    character = np.maximum.accumulate(np.where(width > 0, np.arange(len(data)), 0))
    at = np.flatnonzero(~spelled[character])
    found.append((at + shift[at], at + shift[at] + 1, vocab.byte_ids[data[at]]))
    start, end, piece = (np.concatenate([values.astype(np.int32) for values in part]) for part in zip(*found))
    found.clear()
    order = np.lexsort((start, end))  # of equally good pieces the longest comes first
    start, end, piece = start[order], end[order], piece[order]
    score = vocab.scores[piece]

    n = len(data) + len(lengths)
    first_edge = np.searchsorted(end, np.arange(n + 1))
    word_start = edges[:-1] + np.arange(len(lengths))
    place = np.arange(n) - np.repeat(word_start, lengths + 1)
    by_place = np.argsort(place, kind="stable")
    bounds = np.cumsum(np.bincount(place, minlength=1)) if n else np.zeros(1, int)
    best, back = np.where(place == 0, 0.0, -np.inf), np.zeros(n, dtype=np.int64)
    for step in range(1, len(bounds)):
        here = by_place[bounds[step - 1]:bounds[step]]
        counts = first_edge[here + 1] - first_edge[here]
        here, counts = here[counts > 0], counts[counts > 0]
        if not len(here):
            continue
        offset = np.cumsum(counts) - counts
        edge = np.arange(counts.sum()) + np.repeat(first_edge[here] - offset, counts)
        reached = best[start[edge]] + score[edge]
        best[here] = np.maximum.reduceat(reached, offset)
        top = np.flatnonzero(reached == np.repeat(best[here], counts))
        word, first = np.unique(np.repeat(np.arange(len(here)), counts)[top], return_index=True)
        back[here[word]] = edge[top[first]]
    return Lattice(word_start, word_start + lengths, best, start, piece, first_edge, back)


def best_pieces(lattice: Lattice, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best pieces of all words in one vector, the first of each word, and what each word's second-best way loses."""
    at, word = lattice.ends.copy(), np.arange(len(lattice.ends))
    owner, ids, loss = [], [], np.full(len(at), np.inf)
    while len(at):
        on = at > lattice.starts[word]
        at, word = at[on], word[on]
        if not len(at):
            break
        # The second-best way leaves the best one at one position and follows the best way from there.
        first, counts = lattice.first_edge[at], lattice.first_edge[at + 1] - lattice.first_edge[at]
        offset = np.cumsum(counts) - counts
        edge = np.arange(counts.sum()) + np.repeat(first - offset, counts)
        lost = np.repeat(lattice.best[at], counts) - lattice.best[lattice.edge_start[edge]] - scores[lattice.edge_id[edge]]
        lost[offset + lattice.back[at] - first] = np.inf
        loss[word] = np.minimum(loss[word], np.minimum.reduceat(lost, offset))
        edge = lattice.back[at]
        owner.append(word)
        ids.append(lattice.edge_id[edge])
        at = lattice.edge_start[edge]
    if not ids:
        return np.zeros(0, np.int32), np.zeros(len(loss) + 1, np.int64), loss
    owner, ids = np.concatenate(owner[::-1]), np.concatenate(ids[::-1])
    order = np.argsort(owner, kind="stable")
    return ids[order].astype(np.int32), np.searchsorted(owner[order], np.arange(len(loss) + 1)), loss


def search(lattice: Lattice, words: list[int], scores: np.ndarray, n: int) -> list[tuple[float, list[list[int]]]]:
    """The ``n`` best ways through a chain of words by A*, from the end to the start.

    Returns each way's loss against the best one and its pieces, word by word. The ``n`` best
    ways to the end of a text pass any position in at most ``n`` different ways behind it, so no
    position is expanded more often, however many ways tie.
    """
    if not words:
        return [(0.0, [])]
    last = len(words) - 1
    count = 0
    heap = [(0.0, count, last, int(lattice.ends[words[last]]), None)]  # loss, tie, word, position, pieces behind it
    found, passed = [], Counter()
    while heap and len(found) < n:
        loss, _, word, at, behind = heapq.heappop(heap)
        while word >= 0 and at == lattice.starts[words[word]]:
            word -= 1
            at = int(lattice.ends[words[word]]) if word >= 0 else 0
        if word < 0:
            ways = [[] for _ in words]
            while behind:
                w, piece, behind = behind
                ways[w].append(piece)
            found.append((loss, ways))
            continue
        passed[word, at] += 1
        if passed[word, at] > n:
            continue
        for edge in range(lattice.first_edge[at], lattice.first_edge[at + 1]):
            start, piece = int(lattice.edge_start[edge]), int(lattice.edge_id[edge])
            more = max(0.0, float(lattice.best[at] - lattice.best[start] - scores[piece]))
            count += 1
            heapq.heappush(heap, (loss + more, count, word, start, (word, piece, behind)))
    return found


def split_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts before every run of spaces and around line feeds: word numbers, bounds of the texts, and the distinct words.

    Like all SentencePiece texts, each starts with an added space, unless it is empty.
    """
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    heads = offsets[:-1][lengths > 0]
    data = np.insert(data, heads, 32)
    offsets = np.concatenate([[0], np.cumsum(lengths + (lengths > 0))])
    space = data == 32
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut |= data == 10
    cut[1:] |= data[:-1] == 10
    cut[offsets[:-1][lengths > 0]] = True
    starts = np.append(np.flatnonzero(cut), len(data)).astype(np.int64)
    units = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    encoded = units.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), np.searchsorted(starts[:-1], offsets), encoded.dictionary


def encode_texts(texts: pa.Array, vocab: Vocabulary, n: int = N_BEST) -> list[list[tuple[float, np.ndarray]]]:
    """The ``n`` best segmentations of each text, as score and piece ids."""
    codes, bounds, distinct = split_units(texts)
    lattice = solve(*text_bytes(distinct), vocab)
    ids, first, loss = best_pieces(lattice, vocab.scores)
    score, count = lattice.best[lattice.ends], np.diff(first)
    result = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        words = codes[start:end]
        sizes = count[words]
        edges = np.cumsum(sizes)
        pieces = ids[np.arange(sizes.sum()) + np.repeat(first[words] - edges + sizes, sizes)]
        total = float(score[words].sum())
        ways = [(total, pieces)]
        if n > 1 and len(words):
            # Other ways among the n best only differ in words that can lose least.
            open_words = np.sort(np.argpartition(loss[words], n - 2)[:n - 1]) if len(words) >= n else np.arange(len(words))
            best = [ids[first[word]:first[word + 1]].tolist() for word in words[open_words].tolist()]
            others = [way for way in search(lattice, words[open_words].tolist(), vocab.scores, n) if way[1] != best]
            for lost, changed in others[:n - 1]:
                parts, done = [], 0
                for word, way in zip(open_words.tolist(), changed):
                    parts += [pieces[done:edges[word] - sizes[word]], np.array(way, dtype=np.int32)]
                    done = edges[word]
                ways.append((total - lost, np.concatenate([*parts, pieces[done:]])))
        result.append(ways)
    return result


def decode_pieces(ids, vocab: Vocabulary) -> str:
    """The text that was encoded; any segmentation gives it back exactly."""
    return b"".join(map(vocab.texts.__getitem__, ids))[1:].decode("utf-8", "replace")


def _model(docs: DataFrame, model_file: str | None):
    """The vocabulary for all tasks, a few megabytes. It is built once, which takes more memory than to use it."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(vocabulary(f.read()))


def encode(docs: DataFrame, n: int = N_BEST, model_file: str | None = None, decoded: bool = False) -> DataFrame:
    """The ``n`` best segmentations of every whole text.

    Returns ``doc_id``, ``rank`` (1 is the best), ``score`` (sum of the pieces' log
    probabilities), ``n_pieces`` and ``pieces``. Of equal scores the longer last piece comes
    first. Null and empty texts have one segmentation without pieces; texts with fewer than
    ``n`` segmentations return all of them. Repeated rows are each segmented, and an empty table
    gives an empty result. ``model_file`` is by default the 32k-piece one in
    the folder named by ``TOKENIZER_DIR``. Other columns are ignored. With ``decoded``, a column
    ``text`` has what the pieces of each row decode to.
    """
    model = _model(docs, model_file)

    def rows(part: pa.RecordBatch) -> pa.RecordBatch:
        found = encode_texts(part.column("text"), model.value, n)
        ways = [way for text in found for way in text]
        sizes = np.array([len(pieces) for _, pieces in ways], dtype=np.int32)
        pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                          pa.array(np.concatenate([pieces for _, pieces in ways]), pa.int32()))
        texts = [pa.array([decode_pieces(ids.tolist(), model.value) for _, ids in ways], pa.string())] if decoded else []
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(text) for text in found]))),
             pa.array([rank for text in found for rank in range(1, len(text) + 1)], pa.int32()),
             pa.array([score for score, _ in ways], pa.float64()), pa.array(sizes), pieces, *texts],
            names=["doc_id", "rank", "score", "n_pieces", "pieces", "text"][:5 + len(texts)])

    def compute(batches):
        for batch in batches:
            yield from map(rows, slices(batch, limit=BLOCK_BYTES))

    return id_and_text(docs.withColumn("doc_id", F.col("doc_id").cast("long"))).mapInArrow(
        compute, "doc_id long, rank int, score double, n_pieces int, pieces array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``rank`` and ``text`` of encoded texts. A null list of pieces gives an empty text."""
    model = _model(encoded, model_file)

    def compute(batches):
        vocab = model.value
        for batch in batches:
            texts = [decode_pieces(ids.as_py() or (), vocab) for ids in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("rank"), pa.array(texts, pa.string())],
                                             names=["doc_id", "rank", "text"])

    return encoded.select("doc_id", "rank", "pieces").mapInArrow(compute, "doc_id long, rank int, text string")
