"""Mix the documents of several sources to target weights.

Each source gets a share of all words by its weight, at most ``MAX_REPEATS`` times its own
words. The documents of a source are put in a random order that depends on their ids only,
and cut into blocks. Whole passes over the source and a last partial one reach its target.

Blocks are dealt to output shards by a splitting tree: at every node the node's blocks are
shuffled and split into two halves, so the number of blocks a child gets from each source
follows the multivariate hypergeometric distribution, no block is dealt twice and none is
lost. Within a shard, documents are shuffled locally. Only the small table of blocks goes
through the tree; documents look up their block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.llm.common import WORD, saved

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHARD_WORDS = 5_000_000
BLOCK_WORDS = SHARD_WORDS // 4
FILL_ROUNDS = 3


def _key() -> Column:
    """The source as text that is never null; null differs from every source."""
    return F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("+"), "source"))


def _position() -> Column:
    """Place of a document in the random order of its source: 48 bits, the first of them name its block."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("order"), "doc_id"), 16)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``key`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn. Targets share the
    words of all sources by weight; what a source can't take, because ``MAX_REPEATS`` times
    its size is less, is shared out again among the others. In the order in which sources
    fill up, the level that the rest could reach rises until the first source that doesn't
    fill up, and falls from there on; its highest value is the final one.
    """
    row = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((row - 1) % len(weights) + 1).cast("int"))
    room = MAX_REPEATS * F.col("source_size")
    filling = Window.orderBy(F.col("room") / F.col("weight"), "key")
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(
        F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("weight", weight).withColumn("room", room).withColumn("level", level)
            .withColumn("target", F.least(F.col("room").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .drop("weight", "room", "level"))


def _cut(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Where the last, partial pass over each source ends: ``key``, ``cut``, and the words still missing.

    The position is narrowed down in steps of 8 bits, so no step sorts more than 256 sums
    per source, and the last one only the few documents of a single step.
    """
    left = plan.select("key", F.col("rest").alias("missing"), F.lit(0).cast("long").alias("prefix"))
    for shift in (40, 32):
        order = Window.partitionBy("key").orderBy("part")
        parts = (sizes.join(left, "key").where(F.shiftright("position", shift + 8) == F.col("prefix"))
                 .groupBy("key", "missing", F.shiftright("position", shift).alias("part")).agg(F.sum("size").alias("words"))
                 .withColumn("before", F.sum("words").over(order) - F.col("words")))
        left = parts.where((F.col("before") <= F.col("missing")) & (F.col("missing") < F.col("before") + F.col("words"))).select(
            "key", (F.col("missing") - F.col("before")).alias("missing"), F.col("part").alias("prefix"))
    order = Window.partitionBy("key").orderBy("position").rangeBetween(Window.unboundedPreceding, 0)
    rows = (sizes.join(left, "key").where(F.shiftright("position", 32) == F.col("prefix"))
            .withColumn("words", F.sum("size").over(order)))
    fits = F.col("words") <= F.col("missing")
    return rows.groupBy("key").agg(
        F.coalesce(F.max(F.when(fits, F.col("position"))), F.shiftleft(F.min("prefix"), 32) - 1).alias("cut"),
        (F.min("missing") - F.coalesce(F.max(F.when(fits, F.col("words"))), F.lit(0))).alias("missing"))


def _fill(sizes: DataFrame, cuts: DataFrame) -> DataFrame:
    """Close most of the gap left at the cut: add the largest other document that fits, a few times."""
    cuts = cuts.withColumn("extra", F.expr("cast(array() as array<bigint>)"))
    for _ in range(FILL_ROUNDS):
        best = (sizes.join(cuts, "key")
                .where("position > cut and size > 0 and size <= missing and not array_contains(extra, doc_id)")
                .groupBy("key").agg(F.max(F.struct("size", "doc_id")).alias("best")))
        cuts = saved(cuts.join(best, "key", "left").select(
            "key", "cut", (F.col("missing") - F.coalesce("best.size", F.lit(0))).alias("missing"),
            F.when(F.col("best").isNull(), F.col("extra")).otherwise(
                F.concat("extra", F.array("best.doc_id"))).alias("extra")), "source-mix")
    return cuts


def _block(place: Column) -> Column:
    """Number of the block that a place in the random order of a source belongs to; a larger source has more blocks."""
    return F.call_function("shiftright", place, (48 - F.col("block_bits")).cast("int"))


def deal_blocks(blocks: DataFrame, levels: int) -> DataFrame:
    """Deal block copies to ``2 ** levels`` shards by the splitting tree: adds ``shard``.

    ``blocks`` has ``key``, ``block`` and ``copy``, one row per block to deal.
    """
    dealt = blocks.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(F.xxhash64(F.lit(level), "key", "block", "copy"), "key", "block", "copy"))
        dealt = dealt.select("key", "block", "copy", (2 * F.col("shard") + F.when(
            2 * place > F.count("*").over(node), 1).otherwise(0)).alias("shard"))
    return dealt


def _levels(sizes: DataFrame) -> int:
    """Levels of a splitting tree whose shards have ``SHARD_WORDS`` words or less."""
    return ((sizes.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS).bit_length()


def _mixed(docs: DataFrame, sizes: DataFrame, levels: int, weights: tuple[int, ...]) -> DataFrame:
    """``docs`` (with ``key`` and ``position``) plus ``source_size``, ``target`` and ``shards``, one per copy taken."""
    sources = sizes.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    plan = source_targets(sources, weights).drop("source")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    plan = saved(plan.withColumn("passes", F.floor(rate + 1e-9)).withColumn(
        "rest", F.greatest(F.lit(0), F.col("target") - F.col("passes") * F.col("source_size"))), "source-mix")
    cuts = _fill(sizes, saved(_cut(sizes, plan), "source-mix"))
    plan = saved(plan.join(cuts, "key", "left").select(
        "key", "source_size", "target", "passes", F.coalesce("cut", F.lit(-1)).alias("cut"),
        F.ceil(F.log2(F.greatest(F.col("source_size") / BLOCK_WORDS, F.lit(1.0)))).cast("int").alias("block_bits"),
        F.coalesce("extra", F.expr("cast(array() as array<bigint>)")).alias("extra")), "source-mix")

    copies = F.col("passes") + F.when(F.col("block") <= _block(F.col("cut")), 1).otherwise(0)
    blocks = (sizes.join(plan, "key").withColumn("block", _block(F.col("position")))
              .groupBy("key", "block").agg(F.first("passes").alias("passes"), F.first("cut").alias("cut"), F.first("block_bits").alias("block_bits"))
              .where(copies > 0)
              .select("key", "block", F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("copy")))
    shards = saved(deal_blocks(blocks, levels).groupBy("key", "block").agg(
        F.array_sort(F.collect_list(F.struct("copy", "shard"))).shard.alias("dealt")), "source-mix")

    added = F.array_contains("extra", F.col("doc_id"))
    taken = F.col("passes") + F.when(F.col("position") <= F.col("cut"), 1).otherwise(0)
    own = F.slice(F.coalesce("dealt", F.expr("cast(array() as array<int>)")), F.lit(1), taken.cast("int"))
    lone = F.pmod("position", F.lit(2 ** levels)).cast("int")
    looked_up = docs.join(plan, "key").withColumn("block", _block(F.col("position"))).join(shards, ["key", "block"], "left")
    return looked_up.withColumn("shards", F.when(added, F.concat(own, F.array(lone))).otherwise(own))


def measured(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words in the whole text), and the place in the mix."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       _key().alias("key"), _position().alias("position"), *more)


def document_shares(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes every document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (words wanted of the source),
    ``taken`` (words taken, repeats counted) and ``shards`` (the output shard of each copy).
    A null source is a source of its own; null and empty texts have size 0. The mix depends
    on ids and sizes only, so reruns agree, and a repeated row is taken as often as its twin.
    """
    sizes = saved(measured(docs), "source-mix")
    return _mixed(sizes, sizes, _levels(sizes), weights).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed documents: whole rows of ``docs``, one per copy taken, shuffled within shards of about ``SHARD_WORDS`` words.

    Repeated rows, nulls and empty texts are treated as in ``document_shares``; an empty table gives an empty result.
    """
    sizes = saved(measured(docs), "source-mix")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _key().alias("key"), _position().alias("position"))
    levels = _levels(sizes)
    return (_mixed(rows, sizes, levels, weights).select("row", "position", F.posexplode("shards").alias("copy", "shard"))
            .repartition(2 ** levels, "shard")
            .sortWithinPartitions("shard", F.xxhash64("copy", "position")).select("row.*"))
