"""Near-duplicate vectors by product quantisation.

Vectors are scaled to length one, so a cosine is a distance. Each vector enters the inverted
list of its nearest coarse centroid and stores its residual as one byte per subspace. A
search probes every list whose centroid could be the nearest one of a vector near enough,
adds up tabulated subspace distances to the codes of the list, and computes the exact cosine
for what comes close.

Long lists have a second level: cells around centroids learnt from the list's own members,
probed in the same way. So a vector meets about as many others however many there are. What
is still long, such as thousands of vectors that are all alike, is cut into blocks and
shared out among many tasks. Equal vectors are searched once, and a block returns numbers of links and a spanning
forest of them, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from orderlens.llm.common import saved
from orderlens.llm.components import connected_components

MIN_COSINE = 0.9
VECTORS_PER_LIST = 200
MAX_LISTS = 1024
SUBSPACES = 16
CODES = 64
SAMPLE = 20_000
BLOCK_ROWS = 2048
# Most cells of a list, and members that they are learnt from. With 1024 lists, cells only
# start to get longer than half a block beyond a billion vectors.
MAX_CELLS = 1024
CELL_SAMPLE = 10_000
# The code distance of a pair may exceed the largest wanted one by so much.
SLACK = 0.35
# Probes cover this many standard deviations of what moving to a near vector changes.
PROBE_DEVIATIONS = 2.25
# Cells lie closer together than lists, often within one group of near vectors.
CELL_DEVIATIONS = 3.0


class Quantiser(NamedTuple):
    """Coarse centroids (lists x width) and, for each subspace, its columns and code words."""

    coarse: np.ndarray
    columns: list[np.ndarray]
    words: list[np.ndarray]


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids ** 2).sum(axis=1) / 2).argmax(axis=1)


def kmeans(points: np.ndarray, k: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Centroids by Lloyd's algorithm; fewer than ``k`` when there are fewer distinct points."""
    points = np.unique(points, axis=0)
    centroids = points[np.random.default_rng(seed).permutation(len(points))[:k]]
    for _ in range(rounds):
        own = _nearest(points, centroids)
        counts = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def fit(sample: np.ndarray, lists: int, subspaces: int = SUBSPACES, codes: int = CODES) -> Quantiser:
    """Learn lists from unit vectors, and code words from what their centroids leave over."""
    coarse = kmeans(sample, lists)
    residual = sample - coarse[_nearest(sample, coarse)]
    columns = [c for c in np.array_split(np.arange(sample.shape[1]), subspaces) if len(c)]
    return Quantiser(coarse, columns, [kmeans(residual[:, c], codes) for c in columns])


def encode(points: np.ndarray, model: Quantiser) -> tuple[np.ndarray, np.ndarray]:
    """List of every vector, and the codes of its residual."""
    own = _nearest(points, model.coarse)
    residual = points - model.coarse[own]
    return own, np.stack([_nearest(residual[:, c], w) for c, w in zip(model.columns, model.words)], axis=1).astype(np.uint8)


def _matrix(column: pd.Series) -> np.ndarray:
    """Vectors from a column of lists, or of packed doubles."""
    if not len(column):
        return np.zeros((0, 1))
    if isinstance(column.iloc[0], bytes):
        return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)
    return np.stack(column.to_numpy()).astype(np.float64)


def probes(x: np.ndarray, coarse: np.ndarray, min_cosine: float,
           deviations: float = PROBE_DEVIATIONS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of vector and list (or cell) to search.

    A vector at the largest wanted distance r changes the difference of the squared distances
    to two centroids by 2 r times their distance times the cosine of the angle between, which
    has a standard deviation of one over the root of the width. Lists that a few such
    deviations could make the nearest are probed.
    """
    squares = (coarse ** 2).sum(axis=1)
    distance = squares - 2 * x @ coarse.T
    nearest = distance.argmin(axis=1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * coarse @ coarse.T, 0))
    reach = 2 * np.sqrt(2 - 2 * min_cosine) * deviations / np.sqrt(x.shape[1])
    return np.nonzero(distance - distance.min(axis=1, keepdims=True) <= reach * apart[nearest] + 1e-12)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node among ``n`` with the smallest one it reaches over the given pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]


def code_distances(residual: np.ndarray, codes: np.ndarray, model: Quantiser) -> np.ndarray:
    """Squared distances between what ``codes`` stand for (rows) and residuals (columns).

    A subspace's table has a row per code word, so a member copies whole rows for all residuals.
    The squares of the residuals themselves are the same for every word and are added at the end.
    """
    distance = np.zeros((len(codes), len(residual)))
    for s, (columns, words) in enumerate(zip(model.columns, model.words)):
        tabulated = (words ** 2).sum(axis=1)[:, None] - 2 * words @ residual[:, columns].T
        distance += tabulated[codes[:, s]]
    return distance + (residual ** 2).sum(axis=1)


def search_block(queries: pd.DataFrame, members: pd.DataFrame, model: Quantiser, min_cosine: float) -> pd.DataFrame:
    """Links between some queries and the members of one block of a list.

    Returns ``node``, ``links`` (other vectors linked to this query here, copies counted)
    and ``root``, a smaller linked node or null.
    """
    here, there = queries["node"].to_numpy(), members["node"].to_numpy()
    x, y = _matrix(queries["unit"]), _matrix(members["unit"])
    codes = np.stack([np.frombuffer(c, np.uint8) for c in members["codes"]])
    residual = x - model.coarse[int(members["cell"].iloc[0]) // MAX_CELLS]
    q, m = np.nonzero(code_distances(residual, codes, model).T <= (np.sqrt(2 - 2 * min_cosine) + SLACK) ** 2)
    near = np.zeros(len(q), bool)
    for start in range(0, len(q), 100_000):
        part = slice(start, start + 100_000)
        near[part] = (x[q[part]] * y[m[part]]).sum(axis=1) >= min_cosine
    near &= here[q] != there[m]
    q, m = q[near], m[near]
    links = np.bincount(q, members["copies"].to_numpy()[m], minlength=len(x)).astype(np.int64)
    nodes, place = np.unique(np.concatenate([here, there]), return_inverse=True)
    moved, root = _forest(place[q], place[len(here) + m], len(nodes))
    linked = np.flatnonzero(links)
    return pd.DataFrame({"node": np.concatenate([here[linked], nodes[moved]]),
                         "links": np.concatenate([links[linked], np.zeros(len(moved), np.int64)]),
                         "root": pd.array(np.concatenate([here[linked], nodes[root]]), dtype="Int64")})


def scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id``, whether a vector is ``sound``, and its ``numbers`` divided by the largest, null if it isn't.

    The largest is a column of its own, so it is found once for each vector and not again for
    each of its numbers. Filter by ``sound`` for the same reason: Spark would work out a
    condition on ``numbers`` in full before it reads them.
    """
    # A null counts as infinite, and Spark takes NaN for the largest of all numbers.
    size = lambda v: F.coalesce(F.abs(v), F.lit(float("inf")))
    measured = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("numbers")
                              ).withColumn("peak", F.array_max(F.transform("numbers", size)))
    sound = (F.col("peak") > 0) & (F.col("peak") < float("inf"))
    return measured.select("vec_id", sound.alias("sound"), F.when(
        sound, F.transform("numbers", lambda v: v / F.col("peak") + 0.0)).alias("numbers"))


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, sample: int = SAMPLE,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links and near-duplicate group of every row of ``vec_id``, ``embedding``.

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of ``min_cosine`` or more,
    copies included), ``component_id`` (smallest vec_id reachable) and ``kept``. Vectors that
    are null, empty, zero, or hold null or non-finite numbers link with nothing, nor do
    vectors of different width. The quantiser learns from at most ``sample`` vectors; all
    vectors are encoded and searched. Lists of more than ``block_rows`` vectors are split into
    cells of about half as many. Repeated rows count as vectors of their own. An empty table
    gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = scaled(vectors)
    # Equal vectors, and those that differ by a factor in an exact way, are searched once.
    classes = saved(rows.where("sound").groupBy("numbers").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    groups, counts = [], []
    for (width,) in classes.select(F.size("numbers")).distinct().collect():  # one model per vector width
        found = _search(classes.where(F.size("numbers") == width), min_cosine, sample, block_rows)
        counts.append(found.groupBy("node").agg(F.sum("links").alias("links")))
        groups.append(found.where("node != root").select("node", "root"))
    if not groups:
        empty = spark.createDataFrame([], "node long, links long")
        groups, counts = [empty], [empty]
    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].union(union(frames[1:]))
    reached = connected_components(union(groups))
    labelled = classes.join(reached, "node", "left").join(union(counts), "node", "left").select(
        "numbers", F.coalesce("component", "node").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(labelled, "numbers", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def _to_cells(rows: DataFrame, cells: DataFrame, parts: Column, choose: Callable) -> DataFrame:
    """Rows of long lists with the ``cell`` of their list that ``choose`` picks, once for each.

    ``cells`` has a row per list with its centroids. A list's rows are dealt to ``parts`` groups,
    each of which gets a copy of that row.
    """
    fields = [f for f in rows.schema if f.name != "list"]
    names = [f.name for f in fields]

    def assign(key: tuple, part: pd.DataFrame, centroids: pd.DataFrame) -> pd.DataFrame:
        found = [part.iloc[:0][names].assign(cell=np.zeros(0, np.int32))]
        for start in range(0, len(part), 1000):
            some = part.iloc[start:start + 1000]
            x = _matrix(some["unit"])
            row, own = choose(x, np.frombuffer(centroids["centroids"].iloc[0]).reshape(-1, x.shape[1]))
            found.append(some.iloc[row][names].assign(cell=(key[0] * MAX_CELLS + own).astype(np.int32)))
        return pd.concat(found, ignore_index=True)

    dealt = rows.withColumn("part", F.pmod(F.xxhash64(F.lit("cell"), "node"), parts).cast("int"))
    copies = cells.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.groupBy("list", "part").cogroup(copies.groupBy("list", "part")).applyInPandas(
        assign, StructType(fields).add("cell", "integer"))


def _search(classes: DataFrame, min_cosine: float, sample: int, block_rows: int) -> DataFrame:
    """``node``, ``links``, ``root`` for vectors of one width. More vectors get more lists, then more cells."""
    spark = classes.sparkSession
    lists = min(MAX_LISTS, 1 + classes.count() // VECTORS_PER_LIST)
    some = classes.orderBy(F.xxhash64("node"), "node").limit(sample).select("numbers").toPandas()
    points = _matrix(some["numbers"])
    model = spark.sparkContext.broadcast(fit(points / np.linalg.norm(points, axis=1, keepdims=True), lists))

    def index(batches):
        for batch in batches:
            unit = _matrix(batch["numbers"])
            if len(unit):
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                own, codes = encode(unit, model.value)
                yield pd.DataFrame({"node": batch["node"], "copies": batch["copies"], "list": own,
                                    "codes": [c.tobytes() for c in codes], "unit": [u.tobytes() for u in unit]})

    indexed = saved(classes.mapInPandas(
        index, "node long, copies long, list int, codes binary, unit binary"), "vectors")

    def asked_of(wanted: np.ndarray) -> DataFrame:
        """Every vector with each list among ``wanted`` that it must search."""
        def probe(batches):
            for batch in batches:
                if len(batch):
                    row, own = probes(_matrix(batch["unit"]), model.value.coarse, min_cosine)
                    row, own = row[wanted[own]], own[wanted[own]]
                    yield pd.DataFrame({"node": batch["node"].to_numpy()[row], "list": own.astype(np.int32),
                                        "unit": batch["unit"].to_numpy()[row]})
        return indexed.select("node", "unit").mapInPandas(probe, "node long, list int, unit binary")

    counted = indexed.groupBy("list").agg(F.count("*").alias("n")).toPandas()  # a row per list
    size = np.zeros(lists, dtype=np.int64)
    size[counted["list"]] = counted["n"]
    long = size > block_rows
    whole = lambda rows: rows.withColumn("cell", F.col("list") * MAX_CELLS).drop("list")
    of_list = lambda values: F.get(F.array(*[F.lit(v) for v in values.tolist()]), F.col("list"))
    members, asked = whole(indexed.where(~of_list(long))), whole(asked_of(~long))
    if long.any():
        def fit_cells(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            wanted = min(MAX_CELLS, -(-2 * int(size[key[0]]) // block_rows))
            return pd.DataFrame({"list": [key[0]], "centroids": [kmeans(_matrix(part["unit"]), wanted).tobytes()]})

        split = indexed.where(of_list(long))
        # The hash keeps about as many members of each list as the sample is to hold.
        drawn = split.where(F.pmod(F.xxhash64(F.lit("sample"), "node"), of_list(size)) < CELL_SAMPLE)
        cells = saved(drawn.select("list", "unit").groupBy("list").applyInPandas(
            fit_cells, "list int, centroids binary"), "vectors")
        parts = of_list(-(-size // block_rows)).cast("int")
        members = saved(members.unionByName(_to_cells(
            split, cells, parts, lambda x, c: (np.arange(len(x)), _nearest(x, c)))), "vectors")
        asked = asked.unionByName(_to_cells(
            asked_of(long), cells, parts, lambda x, c: probes(x, c, min_cosine, CELL_DEVIATIONS)))

    # At most MAX_LISTS * MAX_CELLS short rows.
    blocks = F.broadcast(members.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")))
    place = lambda salt: F.pmod(F.xxhash64(F.lit(salt), "node"), F.col("blocks")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Queries are cut up in the same way, and every part of them meets every block of the cell.
    asked = asked.join(blocks, "cell").select("node", "unit", "cell", place("query").alias("part"), each.alias("block"))
    held = members.join(blocks, "cell").select(
        "node", "copies", "codes", "unit", "cell", place("member").alias("block"), each.alias("part"))

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"node": [], "links": [], "root": []}).astype({"node": "int64", "links": "int64", "root": "int64"})
        parts = [search_block(queries.iloc[i:i + 512], block, model.value, min_cosine) for i in range(0, len(queries), 512)]
        return pd.concat(parts, ignore_index=True)

    keys = ["cell", "part", "block"]
    return saved(asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        compare, "node long, links long, root long"), "vectors")
