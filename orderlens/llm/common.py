"""Helpers shared by the corpus operators: saved intermediate tables and fast word splitting.

A word is a run of characters other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlens.storage import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2_000_000
BATCH_BYTES = 4_000_000


def bound_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python in batches of a few megabytes, as ten thousand texts at once can take a lot of memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result is computed once, survives lost executors, and starts a new plan.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """Only ``doc_id``, ``text`` (null becomes empty) and the named columns."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def sampled_texts(docs: DataFrame, condition: Column, count: int) -> DataFrame:
    """``doc_id`` and ``text`` of the ``count`` rows that meet a condition on ``text`` and come first by the hash of their id.

    The ids are chosen first, so no task passes on more texts than it has of the sample. Rows that
    share a chosen id are all returned, rows without an id none.
    """
    texts = id_and_text(docs).where(condition)
    first = texts.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
    return texts.join(saved(first.distinct(), "sample"), "doc_id", "left_semi")


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``limit`` text bytes, so memory stays bounded."""
    sizes = np.diff(text_offsets(batch.column(column)))
    piece = np.cumsum(sizes) // limit
    edges = np.flatnonzero(np.diff(piece)) + 1
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(sizes)], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the rows of a string array within its data buffer."""
    if not len(texts):
        return np.zeros(1, dtype=np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array in one vector, and the offsets of its rows from zero."""
    offsets = text_offsets(texts)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of many texts: a code per word, each text's first word, and the distinct words."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z and leave all other bytes."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def word_array(texts: pa.Array, lower: bool = False, members: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """All words of an array of texts, and the number of the first word of each text.

    ``members`` tells for each of the 256 bytes whether words have it; by default all but white space.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = lower_ascii(data)
    solid = members[data] if members is not None else ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = solid[heads]
    position = np.cumsum(solid) - solid
    starts = np.append(position[first], solid.sum()).astype(np.int64)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data[solid])])
    return words, np.concatenate([[0], np.cumsum(first)])[offsets]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split a whole array of texts at white space, without a Python object per word."""
    words, bounds = word_array(texts, lower)
    encoded = words.dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), bounds, encoded.dictionary)
