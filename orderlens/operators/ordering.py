"""Global row numbers and running sums without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
That is fine for a few hundred aggregated rows, but not for millions of
customers or distinct values. Here the rows are range-partitioned on the sort
key instead, numbered and summed within each range, and shifted by the totals
of all earlier ranges. Those per-range totals have one row per partition, a
size fixed by the partition count, so they are broadcast to the ranges.

Ranges are balanced by sampling the full sort key (including a tie-breaker),
so even a value shared by a third of the rows is split across ranges.

The numbering and the per-range totals must see the same ranges. Left to the
optimizer, each would read its own columns and be partitioned with bounds of
its own, so the partitioned rows are checkpointed to the shared folder once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.storage import shared_dir


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(
    df: DataFrame,
    order_by: list[Column],
    *,
    weight: str | None = None,
    rank_col: str = "rank",
    cum_col: str = "cum_weight",
    total_rows_col: str = "total_rows",
    total_weight_col: str = "total_weight",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order_by`` order and, with ``weight``, its running sum.

    ``order_by`` must give a total order (end it with a unique column), so that
    positions are deterministic. Also adds the total row count and, with
    ``weight``, the total weight, both the same on every row.
    """
    parts = _partition_count(df, num_partitions)
    ranged = df.repartitionByRange(parts, *order_by).withColumn("_range", F.spark_partition_id())
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint()

    local = Window.partitionBy("_range").orderBy(*order_by)
    numbered = ranged.withColumn("_local_pos", F.row_number().over(local))
    range_aggs = [F.count(F.lit(1)).alias("_range_rows")]
    if weight is not None:
        numbered = numbered.withColumn(
            "_local_cum",
            F.sum(weight).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        range_aggs.append(F.sum(weight).alias("_range_weight"))

    # One row per range: the totals of all earlier ranges and of all ranges.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    per_range = ranged.groupBy("_range").agg(*range_aggs)
    offset_cols = [
        F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_range_rows").over(everything).alias(total_rows_col),
    ]
    if weight is not None:
        offset_cols += [
            F.sum("_range_weight").over(earlier).alias("_weight_before"),
            F.sum("_range_weight").over(everything).alias(total_weight_col),
        ]
    offsets = per_range.select("_range", *offset_cols)

    out = numbered.join(F.broadcast(offsets), "_range")
    out = out.withColumn(rank_col, F.col("_rows_before") + F.col("_local_pos"))
    drop = ["_range", "_local_pos", "_rows_before"]
    if weight is not None:
        out = out.withColumn(
            cum_col, F.coalesce(F.col("_weight_before"), F.lit(0)) + F.col("_local_cum")
        )
        drop += ["_local_cum", "_weight_before"]
    return out.drop(*drop)
