"""Whiten embeddings: turn them so that their components are uncorrelated and have unit variance.

Vectors are first rounded to whole numbers, so all sums are exact. Sums of products of two
dimensions come from bit planes: each bit of a dimension is packed over many rows into machine
words, and the set bits that two planes share, weighted by the planes' place values, add up to
the product. Tasks add up the blocks they read; only the table of sums, whose size is the
square of the number of dimensions, reaches the driver. It is centred as whole numbers
before its eigenvectors are computed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orderlens.llm.common import saved

STEPS = 64  # steps of the fixed-point numbers in one unit
OFFSET = 1_000_000  # added to all fixed-point numbers
LARGEST = 2.0 ** 40  # entries beyond this don't count as finite
COMPONENTS = 16
BLOCK_ENTRIES = 4_000_000


class Whitening(NamedTuple):
    """Number and sums of the distinct vectors (without ``OFFSET``), a column per component, and what each explains."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def fixed_point(vector: Column) -> Column:
    """Whole numbers for the entries of a vector, ``OFFSET`` not added."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS).cast("long"))


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Vectors with finite entries only."""
    return vectors.where(F.col(column).isNotNull() & F.forall(column, lambda entry: F.coalesce(
        F.abs(entry.cast("double")) < LARGEST, F.lit(False))) & (F.size(column) > 0))


def matrices(batches, column: str = "x"):
    """Blocks of rows with the vectors in ``column`` as a matrix of whole numbers."""
    for batch in batches:
        if not len(batch):
            continue
        sizes = np.diff(batch.column(column).offsets.to_numpy())
        if (sizes != sizes[0]).any():
            raise ValueError("vectors of different lengths can't be whitened together")
        step = max(1, BLOCK_ENTRIES // int(sizes[0]))
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            yield part, part.column(column).flatten().to_numpy().reshape(len(part), -1)


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each dimension and of the products of all pairs of dimensions over the rows of ``x``."""
    low = x.min(axis=0)
    shifted = x - low
    bits = [int(top).bit_length() for top in shifted.max(axis=0)]
    dimension = np.repeat(np.arange(len(bits)), bits)
    place = np.concatenate([np.arange(count) for count in bits]).astype(np.int64)
    packed = np.packbits((shifted.T[dimension] >> place[:, None] & 1).astype(bool), axis=1)
    planes = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
    shared = np.zeros((len(planes), len(planes)), dtype=np.int64)
    for i, plane in enumerate(planes):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    # Python's whole numbers take over where 64 bits may not be enough.
    largest = max(int(np.abs(x).max()), max(bits) and 2 ** max(bits))
    kind = np.int64 if 4 * largest ** 2 * len(x) < 2 ** 62 else object
    weights = np.zeros((len(bits), len(planes)), dtype=kind)
    weights[dimension, np.arange(len(planes))] = np.array([1 << int(p) for p in place], dtype=kind)
    sums = weights @ shared.diagonal().astype(kind)
    products = weights @ shared.astype(kind) @ weights.T
    low = low.astype(kind)
    shift = np.outer(low, sums)
    return sums + len(x) * low, products + shift + shift.T + len(x) * np.outer(low, low)


def _collect_sums(rows: DataFrame, compute, kind: str) -> dict[tuple[int, int], int | float]:
    """Add up the tables of numbers that ``compute`` gives for the tasks; entries are keyed by row and column."""
    def table(batches):
        total = compute(batches)
        if total is not None:
            row, column = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row, pa.int32()), pa.array(column, pa.int32()),
                 pa.array([str(total[i, j]) for i, j in zip(row, column)], pa.string())], names=["row", "column", "value"])

    return {(r["row"], r["column"]): r["value"] for r in rows.mapInArrow(table, "row int, column int, value string")
            .groupBy("row", "column").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect()}


def _square(entries: dict[tuple[int, int], int | float], size: int) -> list[list[int | float]]:
    return [[entries[min(i, j), max(i, j)] for j in range(size)] for i in range(size)]


def train(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn a whitening from the distinct vectors; None if no two of them differ.

    Vectors that are null or empty or have null or non-finite entries are left out. Directions without variance
    are no components, so there can be fewer than ``components``. All vectors must have the same length.
    """
    distinct = saved(usable(vectors, column).select(fixed_point(F.col(column)).alias("x")).distinct(), "whitening")

    def scatter(batches):
        total = None
        for _, x in matrices(batches):
            sums, products = cross_products(x)
            # The count and the sums take the first row of the table.
            part = np.block([[np.array([[len(x)]], object), sums[None].astype(object)], [sums[:, None].astype(object), products.astype(object)]])
            total = part if total is None else total + part
        return total

    entries = {key: int(value) for key, value in _collect_sums(distinct, scatter, "decimal(38,0)").items()}
    if not entries:
        return None
    size = max(row for row, _ in entries) + 1
    table = _square(entries, size)
    n, sums = table[0][0], table[0][1:]
    covariance = np.array([[(n * table[i][j] - table[0][i] * table[0][j]) / n ** 2 for j in range(1, size)] for i in range(1, size)])
    values, turned = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values)[:components] if values[i] > size * np.finfo(float).eps * values.max() > 0]
    if not order:
        return None
    model = Whitening(n, sums, turned[:, order] / np.sqrt(values[order]), values[order] / np.trace(covariance), 0.0)

    def spread(batches):
        total = None
        for _, x in matrices(batches):
            white = project(x, model)
            part = white.T @ white
            total = part if total is None else total + part
        return total

    achieved = np.array(_square(_collect_sums(distinct, spread, "double"), len(order))) / n
    return model._replace(identity_error=round(float(np.abs(achieved - np.eye(len(order))).max()), 12))


def centred(x: np.ndarray, model: Whitening) -> np.ndarray:
    """``n`` times the distance of each entry from its mean, exactly."""
    kind = np.int64 if model.n * 2 * max(int(np.abs(x).max()), *map(abs, model.sums), 1) < 2 ** 62 else object
    return model.n * x.astype(kind) - np.array(model.sums, dtype=kind)


def project(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Whitened components of the rows of ``x``."""
    return (centred(x, model) / model.n).astype(float) @ model.directions


def deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact squared distance of each row from the mean, times ``n`` squared; None where 63 bits are too few."""
    distance = centred(x, model)
    if distance.dtype == object or float(np.abs(distance).max()) ** 2 * x.shape[1] >= 2 ** 62:
        return [total if total < 2 ** 63 else None for total in (distance.astype(object) ** 2).sum(axis=1)]
    return (distance ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding") -> DataFrame:
    """Whitened components of every vector, a row for each.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors that
    the model was learned from), ``deviation`` (squared distance from the mean in fixed-point
    steps, times ``n`` squared; null if it doesn't fit), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``: how far the covariance of the
    whitened vectors is from the identity. Vectors that are null or empty or have null or non-finite entries
    give no rows, and nor does a model of None. Repeated rows each give rows; other columns are ignored.
    """
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def compute(batches):
        for part, x in matrices(batches):
            white = project(x, model)
            rows, k = white.shape
            row = pa.array(np.repeat(np.arange(rows), k))
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id").take(row), pa.array(np.tile(np.arange(1, k + 1), rows), pa.int32()),
                 pa.array(np.full(rows * k, model.n, np.int64)), pa.array(deviations(x, model), pa.int64()).take(row),
                 pa.array(white.reshape(-1)), pa.array(np.tile(model.explained, rows)),
                 pa.array(np.full(rows * k, model.identity_error))], names=names)

    rows = usable(vectors, column).select(F.col("vec_id").cast("long"), fixed_point(F.col(column)).alias("x"))
    return (rows if model else rows.limit(0)).mapInArrow(
        compute, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
