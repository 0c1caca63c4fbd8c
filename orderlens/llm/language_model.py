"""Log-probabilities of texts under an n-gram model learned from the corpus itself.

Smoothed n-grams form a weighted automaton. A state remembers the last words; an arc for a
next word leads to a new state and has a weight; where a state lacks an arc for a word, its
failure arc leads to the state with a shorter memory, at a cost. One walk from left to right
carries the state through a text and adds up the weights on its path.

Every n-gram of the training texts is counted, however rare, so the automaton grows with the
corpus and no task holds it all. Texts are read in blocks of a few megabytes. Each block lists
its distinct n-grams, a shuffle by ranges of their hashes adds up the counts of all blocks, and
every block gets back the counts of its own n-grams. From them it builds the part of the
automaton that its texts can pass.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.common import id_and_text, saved, slices, word_array

BLOCK_BYTES = 6_000_000
# How often a state must have been seen to weigh as much as the state its failure arc leads to,
# for states that remember one word, two words, and so on.
PRIORS = (1000.0, 5.0)
DISCOUNT = 0.75
LEAST_RANGES = 512
RANGE_NGRAMS = 1_500_000
# Longer n-grams keep as many bits of their hashes as make a clash with any other this unlikely.
CLASH_BITS = 20
STRIDE = 256
END = xxhash.xxh64_intdigest(b"") | 1  # stands for the end of a text


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers, byte by byte of their place value: most are small."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), codec="zstd", asbytes=True)


def unpack(packed: bytes, count: int, kind: type) -> np.ndarray:
    """Undo ``pack`` for ``count`` numbers of a NumPy type."""
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, width * count, codec="zstd"), np.uint8).reshape(width, count)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


BLOCKS = "block long, doc_id array<long>, held_out array<boolean>, sizes array<int>, words binary, hashes binary, learned long"


def _read_blocks(docs: DataFrame) -> DataFrame:
    """One row per block: its documents, the numbers of all their words, and the hash of each distinct word.

    ``learned`` counts the tokens of the training texts. Block numbers are random; the table is
    saved at once, so all later steps see the same ones.
    """
    def read(batches):
        for batch in batches:
            for part in slices(batch, limit=BLOCK_BYTES):
                split = [word_array(piece.column("text"), lower=True) for piece in slices(part)]
                encoded = pa.concat_arrays([words for words, _ in split]).dictionary_encode()
                codes, distinct = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct.to_pylist()), np.uint64, len(distinct)) | np.uint64(1)
                common = np.lexsort((hashes, -np.bincount(codes, minlength=len(distinct))))  # sorted hashes take less space
                rank = np.empty(len(common), dtype=np.int32)
                rank[common] = np.arange(len(common))
                sizes = np.concatenate([np.diff(bounds) for _, bounds in split]).astype(np.int32)
                learned = ~part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().int >> 65]), one(part.column("doc_id")), one(part.column("held_out")), one(pa.array(sizes)),
                     pa.array([pack(rank[codes])], pa.binary()),
                     pa.array([pack(np.diff(hashes[common], prepend=np.uint64(0)))], pa.binary()), pa.array([int((sizes[learned] + 1).sum())])],
                    names=["block", "doc_id", "held_out", "sizes", "words", "hashes", "learned"])

    return saved(docs.mapInArrow(read, BLOCKS), "language-model")


def _mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(words: np.ndarray, order: int, spare: int = 1) -> list[np.ndarray]:
    """Hashes of the n-grams of one to ``order`` words that end at each word; only those of single words are odd.

    The last ``spare`` bits of longer n-grams are zero, so that lists of them take less space.
    An n-gram that would reach back beyond the start of its text is replaced by the next shorter one.
    """
    grams, reach = [words], np.ones(len(words), dtype=bool)
    for length in range(2, order + 1):
        reach[length - 2:length - 1] = False
        reach[length - 1:] &= words[:len(words) - length + 1] != np.uint64(END)
        longer = grams[-1].copy()
        longer[1:] = _mix(_mix(grams[-1][:-1] + np.uint64(length)) + words[1:]) >> np.uint64(spare) << np.uint64(spare)
        grams.append(np.where(reach, longer, grams[-1]))
    return grams


def _block_ngrams(row: dict, order: int, spare: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of a block, the place of each token's n-grams among them (a row per length), and the texts' sizes."""
    sizes = np.array(row["sizes"], dtype=np.int64)
    codes = unpack(row["words"], int(sizes.sum()), np.int32)
    hashes = np.cumsum(unpack(row["hashes"], int(codes.max(initial=-1)) + 1, np.uint64), dtype=np.uint64)
    words = np.insert(hashes[codes], np.cumsum(sizes), np.uint64(END))
    grams = np.concatenate(hash_ngrams(words, order, spare))
    by_hash = np.argsort(grams).astype(np.int32)
    grams = grams[by_hash]
    new = np.append(True, grams[1:] != grams[:-1])
    places = np.empty(len(grams), dtype=np.int32)
    places[by_hash] = np.cumsum(new, dtype=np.int32) - 1
    return grams[new], places.reshape(order, -1), sizes + 1


def _count_ngrams(blocks: DataFrame, order: int, ranges: int, spare: int) -> DataFrame:
    """How often the training texts of all blocks have each n-gram of each block.

    A row has the counts (``totals``, packed) of a block's n-grams whose hashes are in one range,
    in the order of the hashes. ``kinds`` adds up to the number of distinct words in training texts.
    """
    shift = np.uint64(64 - (ranges - 1).bit_length())

    def list_ngrams(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                grams, places, sizes = _block_ngrams(row, order, spare)
                learned = np.repeat(~np.array(row["held_out"], dtype=bool), sizes)
                n = np.zeros(len(grams), dtype=np.int32)
                before = np.zeros(places.shape[1], dtype=np.int64) - 1
                for place in places:  # a shorter n-gram that stands for a longer one counts once
                    n += np.bincount(place[learned & (place != before)], minlength=len(grams)).astype(np.int32)
                    before = place
                edges = np.searchsorted(grams >> shift, np.arange(ranges + 1, dtype=np.uint64))
                some = np.flatnonzero(np.diff(edges))
                cut = [slice(edges[r], edges[r + 1]) for r in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), pa.array(np.full(len(some), row["block"])), pa.array(np.diff(edges)[some].astype(np.int32)),
                     pa.array([pack(np.diff(grams[c], prepend=np.uint64(0))) for c in cut], pa.binary()),
                     pa.array([pack(n[c]) for c in cut], pa.binary())], names=["range", "block", "size", "grams", "n"])

    def add_up(group: pa.Table) -> pa.Table:
        sizes = group["size"].to_pylist()
        edges = np.cumsum([0, *sizes])
        grams, n = np.empty(edges[-1], dtype=np.uint64), np.empty(edges[-1], dtype=np.int32)
        for row, (i, j) in enumerate(zip(edges, edges[1:])):
            np.cumsum(unpack(group["grams"][row].as_py(), j - i, np.uint64), dtype=np.uint64, out=grams[i:j])
            n[i:j] = unpack(group["n"][row].as_py(), j - i, np.int32)
        by_hash = np.argsort(grams).astype(np.int32)
        grams, n = grams[by_hash], n[by_hash]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        sums = np.add.reduceat(n, first, dtype=np.int64)
        kinds = np.zeros(len(sizes), dtype=np.int64)
        kinds[0] = np.count_nonzero(sums[(grams[first] & np.uint64(1)) == 1])
        totals = np.empty(len(grams), dtype=np.int64)
        totals[by_hash] = np.repeat(sums, np.diff(first, append=len(grams)))
        return pa.table({"block": group["block"], "range": group["range"], "size": group["size"], "kinds": kinds,
                         "totals": pa.array([pack(totals[i:j]) for i, j in zip(edges, edges[1:])], pa.binary())})

    listed = blocks.select("block", "held_out", "sizes", "words", "hashes").mapInArrow(
        list_ngrams, "range long, block long, size int, grams binary, n binary")
    return saved(listed.groupBy("range").applyInArrow(add_up, "block long, range long, size int, kinds long, totals binary"), "language-model")


class Automaton(NamedTuple):
    """States are numbers of the n-grams that they remember; the last state, ``root``, remembers nothing.

    ``arcs`` has the sorted keys ``state * root + word`` of all arcs, then one that no word has; each arc has a
    weight and a target. Every state has a failure arc to ``shorter`` at a ``cost``. The root has an arc
    for each word instead, to ``first_target``. Weights and costs are log10 probabilities.
    """

    root: int
    arcs: np.ndarray
    weight: np.ndarray
    target: np.ndarray
    shorter: np.ndarray
    cost: np.ndarray
    first_weight: np.ndarray
    first_target: np.ndarray


def build_automaton(places: np.ndarray, totals: np.ndarray, single: np.ndarray, priors: tuple[float, ...]) -> Automaton:
    """States and arcs for the n-grams of some texts.

    ``places`` has the number of the n-gram that ends at each token, a row per length; where a text has too few
    words, that of the next shorter one. ``totals`` has the training count of each n-gram and ``single``
    the probability of each that is a single word.
    """
    root, order = len(totals), len(priors) + 1
    likely = single.astype(np.float64)
    shorter, cost = np.full(root, root, dtype=np.int32), np.zeros(root)
    arcs, weights, targets = [np.array([np.iinfo(np.int64).max])], [np.zeros(1)], [np.zeros(1, dtype=np.int32)]
    for length, here in enumerate(places, 1):
        whole = here != places[length - 2] if length > 1 else np.ones(len(here), dtype=bool)
        end = np.full(root, -1, dtype=np.int32)  # a token where each n-gram of this length ends
        end[here[whole]] = np.flatnonzero(whole)
        grams = np.flatnonzero((end >= 0) & (totals > 0))
        end = end[grams]
        suffix = places[length - 2][end] if length > 1 else np.full(len(grams), root, dtype=np.int32)
        if length > 1:
            before, prior = places[length - 2][end - 1], priors[length - 2]
            likely[grams] = (totals[grams] + prior * likely[suffix]) / (totals[before] + prior)
            arcs.append(before.astype(np.int64) * root + places[0][end])
            weights.append(np.log10(likely[grams]))
            targets.append((grams if length < order else suffix).astype(np.int32))
        if length < order:
            shorter[grams] = suffix
            cost[grams] = np.log10(priors[length - 1] / (totals[grams] + priors[length - 1]))
    arcs = np.concatenate(arcs)
    by_key = np.argsort(arcs)
    known = np.where(totals > 0, np.arange(root, dtype=np.int32), np.int32(root))
    return Automaton(root, arcs[by_key], np.concatenate(weights)[by_key], np.concatenate(targets)[by_key], shorter, cost,
                     np.log10(single), known)


def follow(model: Automaton, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of reading a word in each state, and the states reached."""
    states, weights, left = states.copy(), np.zeros(len(states)), np.arange(len(states))
    while len(left):
        at_root = states[left] == model.root
        last, left = left[at_root], left[~at_root]
        weights[last] += model.first_weight[words[last]]
        states[last] = model.first_target[words[last]]
        state = states[left]
        key = state.astype(np.int64) * model.root + words[left]
        arc = np.searchsorted(model.arcs, key)
        hit = model.arcs[arc] == key
        weights[left] += np.where(hit, model.weight[arc], model.cost[state])
        states[left] = np.where(hit, model.target[arc], model.shorter[state])
        left = left[~hit]
    return weights, states


def walk(model: Automaton, words: np.ndarray, sizes: np.ndarray, memory: int) -> np.ndarray:
    """Log10 probability of every token, by one walk through each text from left to right.

    Many walks go side by side. Long texts are cut into strides. As states remember ``memory``
    words at most, a walk that starts as many words before its stride enters it in the right state.
    """
    ends = np.cumsum(sizes)
    strides = -(-sizes // STRIDE)
    text = np.repeat(np.arange(len(sizes)), strides)
    stride = np.arange(len(text)) - np.repeat(np.cumsum(strides) - strides, strides)
    begin = (ends - sizes)[text] + stride * STRIDE
    enter = np.where(stride > 0, begin - memory, begin)
    length = np.minimum(begin + STRIDE, ends[text]) - enter
    by_length = np.argsort(-length, kind="stable")
    begin, enter, length = begin[by_length], enter[by_length], length[by_length]
    result, states = np.zeros(len(words)), np.full(len(text), model.root, dtype=np.int32)
    for step in range(length.max(initial=0)):
        walking = np.searchsorted(-length, -step)
        at = enter[:walking] + step
        weights, states[:walking] = follow(model, states[:walking], words[at])
        counted = at >= begin[:walking]
        result[at[counted]] = weights[counted]
    return result


def score(docs: DataFrame, priors: tuple[float, ...] = PRIORS) -> DataFrame:
    """Score every whole text; learn from those whose ``held_out`` is false.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``. A to Z are lower-cased; tokens are the
    words and one end per text, and all words that no training text has count as one unknown
    word. States remember as many words as there are ``priors``. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (log10 probability under single words with half a count added) and ``score``
    (under the automaton). Null counts as empty: a lone end. Repeated rows are each scored and
    learned from, other columns are ignored, and an empty table gives an empty result. Single words are told apart by 63
    bits of their hashes, longer n-grams by so many that one in a million clashes with another.
    """
    order = len(priors) + 1
    texts = id_and_text(docs.withColumn("doc_id", F.col("doc_id").cast("long")), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = _read_blocks(texts)
    tokens, most = blocks.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.coalesce(F.sum(
        F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size + 1)), F.lit(0))).first()
    ranges = 1 << (max(LEAST_RANGES, order * most // RANGE_NGRAMS) - 1).bit_length()
    spare = max(1, 64 - CLASH_BITS - (order * most).bit_length())
    counts = _count_ngrams(blocks, order, ranges, spare)
    kinds = counts.agg(F.sum("kinds")).first()[0] or 0

    def add_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        _, places, sizes = _block_ngrams(row, order, spare)
        counts = counts.sort_by("range")
        totals = np.concatenate([unpack(t.as_py(), size, np.int64) for t, size in zip(counts["totals"], counts["size"].to_pylist())])
        single = np.where(totals > 0, totals - DISCOUNT, DISCOUNT * kinds + 1) / (tokens + 1)
        words = places[0]
        scores = walk(build_automaton(places, totals, single, priors), words, sizes, len(priors))
        starts, total = np.cumsum(sizes) - sizes, totals[words]
        add = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "doc_id": pa.array(row["doc_id"], pa.int64()), "held_out": row["held_out"], "n_tokens": sizes,
            "n_known": add((total > 0).astype(np.int64)), "train_tokens": np.full(len(sizes), tokens, dtype=np.int64),
            "base_score": add(np.log10((total + 0.5) / (tokens + 0.5 * (kinds + 1)))), "score": add(scores)})

    return blocks.drop("learned").groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
