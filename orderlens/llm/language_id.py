"""Language of a text by its nearest centroid.

A text becomes a vector of character n-gram frequencies, weighted down for n-grams that
occur in most texts (TF-IDF) and scaled to length one. Each language has several centroids,
found by clustering its sample texts, because prose, lists and short notes of one language
look different. The centroid with the highest cosine names the language. A text is rejected when
its cosine is below half of what nearly all sample texts of that language reach with centroids
that weren't fitted on them, allowing for its length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from orderlens.llm.common import id_and_text, lower_ascii, saved, slices, text_bytes

DIMENSIONS = 4096
CENTROIDS = 3
SAMPLE_PER_LANGUAGE = 400
REJECT_SHARE = 0.5
LONE_LEAST = 0.2  # for a language with a single sample text
SHORT = 200
UNKNOWN = "und"
SAMPLE_GROUPS = 50


class LanguageModel(NamedTuple):
    """Languages and centroids (one row each), n-gram weights, and the least cosine each centroid accepts."""

    languages: np.ndarray
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed counts of UTF-8 byte pairs and triples, one row per text. Digits and signs count as spaces."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    data = np.where(((data >= 97) & (data <= 122)) | (data >= 128), data, 32).astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))
    counts = np.zeros(len(texts) * DIMENSIONS)
    gram = data
    for n in (2, 3):
        if len(data) < n:
            break
        gram = gram[:-1] * np.uint32(257) + data[n - 1:]
        inside = (row[n - 1:] == row[:len(gram)]) & ~((data[n - 1:] == 32) & (data[n - 2:-1] == 32))
        slot = (gram * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount((row[:len(gram)].astype(np.int64) * DIMENSIONS + slot)[inside], minlength=len(counts))
    return counts.reshape(len(texts), DIMENSIONS)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Dampened frequencies times n-gram weights, scaled to length one (zero stays zero)."""
    values = np.log1p(counts) * weights
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-12)


def length_share(counts: np.ndarray) -> np.ndarray:
    """Share of a long text's cosine that a text reaches: it grows with the root of the distinct n-grams."""
    distinct = (counts > 0).sum(axis=1)
    return np.sqrt(distinct / (distinct + SHORT))


def cluster(points: np.ndarray, k: int = CENTROIDS, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starting points: centroids, and each point's cosine with its own."""
    chosen = [0]
    for _ in range(min(k, len(points)) - 1):
        chosen.append(int((points @ points[chosen].T).max(axis=1).argmin()))
    centroids = points[chosen]
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.stack([points[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c]
                         for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids, (points @ centroids.T).max(axis=1)


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit centroids on about ``per_language`` texts of each value of ``lang``, never more than that.

    Each language is fitted in a task of its own from its sample. Rows without a language
    or without a letter in the text are left out.
    """
    # Ids are dealt to groups that give a few each, so no task ranks all ids of a language.
    groups = min(SAMPLE_GROUPS, per_language)
    order = Window.partitionBy("lang", "group").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = docs.where("lang is not null and text rlike '\\\\p{L}'").select(
        "lang", "doc_id", F.pmod(F.xxhash64(F.lit("group"), "doc_id"), F.lit(groups)).alias("group"))
    ids = saved(ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language // groups)
                .select("lang", "doc_id").distinct(), "language-sample")
    sample = saved(id_and_text(docs.where("lang is not null"), "lang").join(ids, ["doc_id", "lang"]), "language-sample")

    def presence(group: pd.DataFrame) -> pd.DataFrame:
        found = (ngram_counts(pa.array(group["text"], pa.string())) > 0).sum(axis=0)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "n": [len(group)], "found": [found.astype(float)]})

    seen = sample.groupBy("lang").applyInPandas(presence, "lang string, n long, found array<double>").toPandas()
    if seen.empty:
        return LanguageModel(np.zeros(0, object), np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros(0))
    weights = np.log((1 + seen["n"].sum()) / (1 + np.sum(np.stack(seen["found"]), axis=0))) + 0.1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        counts = ngram_counts(pa.array(group.sort_values("doc_id")["text"], pa.string()))
        points = vectors(counts, weights)
        found, _ = cluster(points)
        least = LONE_LEAST
        if len(points) > 1:
            half, _ = cluster(points[::2])
            unseen = (points[1::2] @ half.T).max(axis=1) / np.maximum(length_share(counts[1::2]), 1e-12)
            least = REJECT_SHARE * float(np.quantile(unseen, 0.01))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "least": least, "centroid": list(found)})

    fitted = sample.groupBy("lang").applyInPandas(
        centroids, "lang string, least double, centroid array<double>").toPandas().sort_values("lang", kind="stable")
    return LanguageModel(fitted["lang"].to_numpy(object), np.stack(fitted["centroid"]), weights, fitted["least"].to_numpy())


def identify(docs: DataFrame, model: LanguageModel, *more: str) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1), ``rejected`` and the columns ``more`` for every whole text.

    Null texts and texts without a letter get ``und``, score 0, and are rejected. Other
    texts always name the nearest language, of equally near ones the first; ``rejected`` tells that it is too far away.
    Repeated rows are each returned, and other columns are ignored.
    Without any language to learn from, all texts are ``und``.
    """
    def compute(batches):
        for batch in batches:
            for part in slices(batch, limit=500_000):
                texts = part.column("text")
                for start in range(0, len(texts), 512):
                    some = texts.slice(start, 512)
                    lettered = np.array([any(map(str.isalpha, text)) for text in some.to_pylist()], dtype=bool)
                    known = lettered & bool(len(model.languages))
                    cosine, counts = np.zeros((len(some), max(1, len(model.languages)))), ngram_counts(some)
                    if len(model.languages):
                        cosine = vectors(counts, model.weights) @ model.centroids.T
                    best = cosine.argmax(axis=1)
                    score = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0.0)
                    names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                    least = model.least[best] if len(model.least) else np.ones(len(some))
                    least = least * length_share(counts)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").slice(start, 512), pa.array(names, pa.string()), pa.array(score),
                         pa.array(~known | (score < least)), *[part.column(name).slice(start, 512) for name in more]],
                        names=["doc_id", "lang_pred", "score", "rejected", *more])

    kept = [f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in more]
    return id_and_text(docs.withColumn("doc_id", F.col("doc_id").cast("long")), *more).mapInArrow(
        compute, "doc_id long, lang_pred string, score double, rejected boolean" + "".join(kept))


def accepted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose text is in no known language. All columns are returned.

    Every row goes by its own text, also where ids are null or repeated; equal rows stay or go together.
    """
    row = [F.col("doc_id").cast("long"), F.xxhash64("text")]
    # Once saved, its size is known, and a small table is sent to the documents instead of shuffling them.
    rejected = saved(identify(docs.select("doc_id", "text", row[1].alias("_rejected_text")), model, "_rejected_text").where("rejected").select(
        F.col("doc_id").alias("_rejected_id"), "_rejected_text").distinct(), "languages")
    return docs.join(rejected, row[0].eqNullSafe(F.col("_rejected_id")) & (row[1] == F.col("_rejected_text")), "left_anti")
