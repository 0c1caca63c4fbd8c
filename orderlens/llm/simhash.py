"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority bit of the hashes of a text's word
shingles. Two texts are linked when their fingerprints differ in few bits.

To find those pairs without comparing all, a fingerprint is mapped to the number of set
bits in each of its 16 segments. Flipping a bit moves this point by one step along one
axis, so the Manhattan distance of two points never exceeds the number of differing bits.
Two fingerprints that differ in two bits have one between them that differs from each in
a single bit; its grid cell is at most one step from both. So every fingerprint enters its
own cell and all cells one step away, and only fingerprints that share a cell go on to the
exact check, which looks for the very fingerprint between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from orderlens.llm.common import id_and_text, saved, text_bytes, lower_ascii, slices
from orderlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = 16
SEGMENT_BITS = 64 // SEGMENTS


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one lower-cased text as a signed 64-bit number; zero without words."""
    joined = b" ".join(text.split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    if len(ends) < shingle_words:
        hashes = [digest(joined, HASH_SEED)]
    else:
        hashes = [digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends[shingle_words - 1:])]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * np.add.reduce(bits, axis=0, dtype=np.int32) > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *more: str) -> DataFrame:
    """``doc_id``, ``bits`` (the fingerprint as a long) and the long columns ``more`` of every whole text.

    A to Z are lower-cased. A text with fewer words than a shingle is hashed as a whole;
    one without words, or null, has fingerprint zero.
    """
    def compute(batches):
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                data = lower_ascii(data).tobytes()
                edges = offsets.tolist()
                bits = [fingerprint(data[i:j], shingle_words) for i, j in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits, pa.int64()), *map(part.column, more)],
                                                 names=["doc_id", "bits", *more])

    return id_and_text(docs.withColumn("doc_id", F.col("doc_id").cast("long")), *more).mapInArrow(
        compute, ", ".join(f"`{name}` long" for name in ("doc_id", "bits", *more)))


def _shift(bits: int) -> F.Column:
    """The number with only these bits set, as a signed long."""
    return F.lit(bits - (1 << 64) if bits >= 1 << 63 else bits).cast("long")


def near_links(distinct: DataFrame) -> DataFrame:
    """Links between fingerprints at most two bits apart, enough to connect every such pair.

    Takes ``bits`` (distinct) and ``doc_id``; returns pairs of doc_id. Fingerprints one bit
    or less from the same fingerprint are all linked to the smallest id among them, so
    groups of any size give links in proportion to their members.
    """
    full = (1 << SEGMENT_BITS) - 1
    counts = [F.bit_count(F.shiftrightunsigned("bits", SEGMENT_BITS * i).bitwiseAND(F.lit(full).cast("long"))).cast("long")
              for i in range(SEGMENTS)]
    own = counts[0]
    for i in range(1, SEGMENTS):
        own = own.bitwiseOR(F.shiftleft(counts[i], SEGMENT_BITS * i))
    located = distinct.select("doc_id", "bits", own.alias("own"))
    # Setting a bit of segment i moves the point one step up its axis, clearing one a step down.
    steps = [F.struct(F.col("own").alias("cell"), F.lit(-1).alias("segment"), F.lit(0).alias("step"))]
    for i in range(SEGMENTS):
        unit = _shift(1 << SEGMENT_BITS * i)
        segment = F.col("bits").bitwiseAND(_shift(full << SEGMENT_BITS * i))
        steps.append(F.when(segment != _shift(full << SEGMENT_BITS * i),
                            F.struct((F.col("own") + unit).alias("cell"), F.lit(i).alias("segment"), F.lit(1).alias("step"))))
        steps.append(F.when(segment != 0,
                            F.struct((F.col("own") - unit).alias("cell"), F.lit(i).alias("segment"), F.lit(-1).alias("step"))))
    entered = located.select("doc_id", "bits", F.explode(F.array(*steps)).alias("at")).where("at is not null").select(
        "doc_id", "bits", "at.*")
    cell = Window.partitionBy("cell")
    sharing = entered.select("*", F.min("bits").over(cell).alias("least"), F.max("bits").over(cell).alias("most")).where(
        "least != most")
    # The fingerprints in this cell that are one flipped bit away, or the fingerprint itself.
    flipped = F.transform(F.sequence(F.lit(0), F.lit(SEGMENT_BITS - 1)), lambda k: F.expr("bits").bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("segment") * SEGMENT_BITS + k).cast("int"))))
    between = F.when(F.col("step") == 0, F.array("bits")).otherwise(
        F.filter(flipped, lambda x: F.signum((F.bit_count(x) - F.bit_count("bits")).cast("double")) == F.col("step")))
    meeting = sharing.select("doc_id", F.explode(between).alias("between")).groupBy("between").agg(
        F.min("doc_id").alias("first"), F.collect_set("doc_id").alias("members"))  # 65 at most: one per flipped bit, and itself
    return meeting.where(F.size("members") > 1).select("first", F.explode("members").alias("other")).where(
        "first != other").distinct()


def _classes(prints: DataFrame) -> DataFrame:
    """``bits`` of each distinct fingerprint and ``component_id``, the smallest doc_id it is linked to."""
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    groups = connected_components(near_links(distinct))
    return saved(distinct.join(groups, distinct.doc_id == groups.node, "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id")), "fingerprints")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest doc_id reachable over links of ``MAX_BITS`` or fewer differing bits. Null and
    empty texts share fingerprint zero and are linked like any other; a repeated row is
    returned as often as it occurs; other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    return prints.join(_classes(prints), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id. All columns are returned.

    Of rows that share that id, the one whose text has the smallest hash stays, and of equal texts
    only one row. Rows without a doc_id are kept, as they can't be told apart.
    """
    key = [F.col("doc_id").cast("long"), F.xxhash64("text")]
    rows = docs.where("doc_id is not null").select("doc_id", "text", key[1].alias("_text"))
    prints = saved(fingerprints(rows, SHINGLE_WORDS, "_text"), "fingerprints")
    texts = prints.join(_classes(prints), "bits").groupBy("component_id", "doc_id", "_text").agg(F.count("*").alias("rows"))
    # Only rows with the id of their group are compared, so no task meets a whole group.
    first = F.min(F.when(F.col("doc_id") == F.col("component_id"), F.col("_text"))).over(Window.partitionBy("doc_id"))
    # Once saved, their sizes are known, and small tables are sent to the documents instead of shuffling them.
    dropped = saved(texts.withColumn("first", first).where("doc_id != component_id or _text != first or rows > 1").select(
        F.col("doc_id").alias("_id"), "_text", F.expr("doc_id = component_id and _text = first").alias("_first")),
        "fingerprints")
    same = (key[0] == F.col("_id")) & (key[1] == F.col("_text"))
    repeated = docs.join(dropped.where("_first"), same, "left_semi").withColumns({"_id": key[0], "_text": key[1]})
    return docs.join(dropped, same, "left_anti").unionByName(repeated.dropDuplicates(["_id", "_text"]).drop("_id", "_text"))
