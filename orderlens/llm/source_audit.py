"""Show how the vocabulary of each source differs from its language and from the other sources.

Terms that a source and its language use equally often differ equally, so terms are grouped
into cells by (count in the source, count in the language). The difference is worked out once per cell, cells are
ranked by it, and only the few cells that reach the top ranks are expanded to their terms.
Two sources are compared the same way: terms that all sources of a language use
equally often form one profile.

All arithmetic is exact. Shares are whole billionths, with two occurrences added to each term.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.llm.common import saved, slices, word_array

# Terms are runs of letters and of all characters beyond ASCII.
TERM_BYTES = np.array([chr(byte).isalpha() or byte >= 128 for byte in range(256)])
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
ADDED = 2
BILLION = 1_000_000_000
BLOCK_BYTES = 4_000_000
BLOCK_SHARES = 1_000_000


def share(count: Column, size: Column) -> Column:
    """One plus the billionths that ``count`` occurrences are of ``size``; ``size`` has the added ones already."""
    return F.call_function("div", (count + ADDED).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)"), size.cast("decimal(20,0)")) + 1


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) of each term in each ``lang`` and ``source``, and the documents (``docs``) that have it.

    Every pair of ``lang`` and ``source`` also has a row with a null term.
    """
    def count(batches):
        for batch in batches:
            for part in slices(batch, limit=BLOCK_BYTES):
                words, bounds = word_array(part.column("text"), lower=True, members=TERM_BYTES)
                encoded = words.dictionary_encode()
                terms, codes = encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                langs, sources = (part.column(name).dictionary_encode() for name in ("lang", "source"))
                group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
                doc = np.repeat(np.arange(len(part)), np.diff(bounds))
                used, n = np.unique(doc * len(terms) + codes, return_counts=True)
                doc, code = np.divmod(used, max(len(terms), 1))
                cells, place = np.unique(group[doc] * len(terms) + code, return_inverse=True)
                cell_group, term = np.divmod(cells, max(len(terms), 1))
                present = np.unique(group)
                lang, source = np.divmod(np.concatenate([present, cell_group]), len(sources.dictionary))
                none = np.zeros(len(present), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
                     pa.concat_arrays([pa.nulls(len(present), pa.string()), terms.take(pa.array(term)).cast(pa.large_string()).cast(pa.string())]),
                     pa.array(np.concatenate([none, np.bincount(place, n, len(cells)).astype(np.int64)])),
                     pa.array(np.concatenate([none, np.bincount(place, minlength=len(cells))]))],
                    names=["lang", "source", "term", "n", "docs"])

    texts = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    return (texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def vocabulary(docs: DataFrame) -> DataFrame:
    """Terms found in enough documents of a language: ``total`` occurrences, and ``uses`` with those of each source that has any.

    Each language also has a row with a null term that lists all its sources.
    """
    return saved(count_terms(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("uses"))
        .where((F.col("docs") >= LEAST_DOCUMENTS) | F.col("term").isNull()), "source-audit")


def source_sizes(terms: DataFrame) -> DataFrame:
    """Occurrences in each source and language, with those added to each term, as ``size`` and ``lang_size``."""
    sizes = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("size"))
    added = terms.groupBy("lang").agg((F.count("term") * ADDED).alias("added"), F.sum("total").alias("total"))
    return saved(sizes.join(added, "lang").select(
        "lang", "source", (F.col("size") + F.col("added")).alias("size"), (F.col("total") + F.col("added")).alias("lang_size")), "source-audit")


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def distinctive_terms(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """The terms that each source uses most above their share in the language, as ``item``, ``value`` and ``rank``."""
    group, cell = ["lang", "source"], ["lang", "source", "n", "total"]
    uses = terms.where("term is not null").select("lang", "term", "total", F.explode("uses").alias("use")).select(
        "lang", "term", "total", "use.source", "use.n").where("n > 0")
    p, q = share(F.col("n"), F.col("size")), share(F.col("total"), F.col("lang_size"))
    cells = saved(uses.groupBy(*cell).agg(F.count("*").alias("terms")).join(sizes, group)
                  .withColumns({"p": p, "q": q}).where("p > q")
                  .select(*cell, "terms", _difference(F.col("p"), F.col("q")).alias("value")), "source-audit")
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    # Cells of equal value share a rank. Each has a term at least, so no more values than ranks are needed.
    reached = (cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
               .withColumn("place", F.row_number().over(falling)).where(F.col("place") <= TOP_TERMS)
               .withColumn("before", F.sum("terms").over(falling) - F.col("terms")).where(F.col("before") < TOP_TERMS)
               .select(*group, "value"))
    return (uses.join(cells.join(reached, [*group, "value"], "left_semi"), cell)
            .withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "term")))
            .where(F.col("rank") <= TOP_TERMS).select(*group, F.col("term").alias("item"), "value", "rank"))


def exact_shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Like ``share``, by long division in steps of a thousand so that 64 bits are enough."""
    rest, shares = counts + ADDED, np.zeros(np.broadcast(counts, sizes).shape, dtype=np.int64)
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, sizes)
        shares = shares * 1000 + step
    return shares + 1


def source_distances(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """How much each two sources of a language differ over all terms, as ``item`` (the other source), ``value`` and ``rank``."""
    sources = sizes.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("sources"))
    # The rows with a null term weigh nothing, but make sure that every pair is there.
    profiles = terms.groupBy("lang", "uses").agg(F.count("term").alias("terms")).join(sources, "lang")

    def compare(batches):
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.take(pa.array(np.flatnonzero(langs.indices.to_numpy() == code)))
                every = rows.column("sources")[0].values
                names, size = every.field("source"), np.maximum(every.field("size").to_numpy(), 1)
                step = max(1, BLOCK_SHARES // len(names))
                sums = np.zeros((len(names), len(names)), dtype=np.int64)
                for start in range(0, len(rows), step):
                    part = rows.slice(start, step)
                    uses = part.column("uses").flatten()
                    counts = np.zeros((len(part), len(names)), dtype=np.int64)
                    row = np.repeat(np.arange(len(part)), np.diff(part.column("uses").offsets.to_numpy()))
                    counts[row, pa.compute.index_in(uses.field("source"), value_set=names).to_numpy()] = uses.field("n").to_numpy()
                    shares = exact_shares(counts, size)
                    weight = part.column("terms").to_numpy()
                    for i in range(len(names)):
                        p = shares[:, i:i + 1]
                        sums[i] += weight @ ((p - shares) ** 2 // (p + shares))
                one, other = np.nonzero(~np.eye(len(names), dtype=bool))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(one), pa.string()), names.take(pa.array(one)), names.take(pa.array(other)), pa.array(sums[one, other])],
                    names=["lang", "source", "item", "value"])

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (profiles.mapInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order)))


def audit(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has
    every other source of the language, part ``term`` up to ``TOP_TERMS`` terms. The highest value
    has rank 1; ties go by the item's UTF-8 bytes. Null ``lang``, ``source`` and ``text``
    count as empty texts, repeated rows count each, and other columns are ignored. A language without a term in
    ``LEAST_DOCUMENTS`` documents has distances of 0 and no terms; an empty table gives an empty result.
    """
    terms = vocabulary(docs)
    sizes = source_sizes(terms)
    parts = {"pair": source_distances(terms, sizes), "term": distinctive_terms(terms, sizes)}
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pair.unionByName(term)
