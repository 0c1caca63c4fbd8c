"""Exact interpolated quantiles that scale with the data.

Spark's exact ``percentile`` merges every distinct value of a group into one
task's memory. Here each group's values are first reduced to
``(value, multiplicity)`` with a map-side combine, so a value repeated by a
third of the rows is one row. The distinct values are then given running
counts with ``ordering.global_rank`` and the values at the two ranks around
each target position are picked with a broadcast join against the few target
rows. The quantile at ``q`` is the value at 0-based position ``q * (n - 1)`` of
the sorted values, interpolated linearly between its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ordering import global_rank


def exact_quantiles(values: DataFrame, group_col: str, value_col: str, probs: list[float],
                    few_groups: bool = True) -> DataFrame:
    """Quantiles of ``value_col`` per ``group_col`` over non-null values.

    Returns ``(group_col, prob, quantile)``; groups without values have no rows. Unset
    ``few_groups`` where the number of groups grows with the data: their target positions are
    then broadcast only if Spark measures them as small.
    """
    counts = (
        values.where(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count(F.lit(1)).alias("_mult"))
    )
    ranked = global_rank(
        counts,
        [F.col(group_col).asc(), F.col(value_col).asc()],
        weight="_mult",
        rank_col="_pos",
        cum_col="_upto",
        total_rows_col="_distinct_total",
        total_weight_col="_weight_total",
    ).select(group_col, value_col, (F.col("_upto") - F.col("_mult")).alias("_from"), "_upto")

    # One row per group: its size and the number of values in earlier groups.
    sizes = counts.groupBy(group_col).agg(F.sum("_mult").alias("_n"))
    earlier = Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))

    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        sizes.select(group_col, "_n", "_start", F.explode(prob_array).alias("prob"))
        .withColumn("_at", F.col("prob") * (F.col("_n") - F.lit(1)).cast("double"))
        .withColumn("_lo", F.floor("_at"))
        .withColumn("_frac", F.col("_at") - F.col("_lo"))
        .select(
            group_col, "prob", "_frac",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("side"), (F.col("_start") + F.col("_lo")).alias("at")),
                    F.struct(F.lit(1).alias("side"),
                             (F.col("_start") + F.ceil("_at")).alias("at")),
                )
            ).alias("_t"),
        )
        .select(group_col, "prob", "_frac", "_t.side", "_t.at")
    )
    targets = targets.withColumnRenamed(group_col, "_target_group")
    ranked = ranked.withColumnRenamed(value_col, "_value")
    hit = (F.broadcast(targets) if few_groups else targets).join(
        ranked,
        (F.col("_target_group") == F.col(group_col))
        & (F.col("_from") <= F.col("at"))
        & (F.col("at") < F.col("_upto")),
    )
    picked = hit.groupBy(F.col("_target_group").alias(group_col), "prob", "_frac").agg(
        F.max(F.when(F.col("side") == 0, F.col("_value").cast("double"))).alias("_low"),
        F.max(F.when(F.col("side") == 1, F.col("_value").cast("double"))).alias("_high"),
    )
    return picked.select(
        group_col,
        "prob",
        F.when(F.col("_frac") == 0, F.col("_low"))
        .otherwise(F.col("_low") + (F.col("_high") - F.col("_low")) * F.col("_frac"))
        .alias("quantile"),
    )
