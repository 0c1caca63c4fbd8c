"""Structured Streaming jobs over arriving files.

Each ``update_*`` function starts a streaming query on a folder of Parquet
files, processes every file available now (at most ``files_per_batch`` per
micro-batch, oldest first) and stops; calling it again later resumes from
its checkpoint, so a stop at any point neither loses nor repeats input. With
``every`` (a processing-time interval such as ``"1 minute"``) the query keeps
running instead and is returned, for the caller to stop.
Each ``current_*`` function reads the result kept so far in the state
folder. State lives under ``state_dir``: Spark checkpoints (offsets, commits
and state-store data) and the per-batch outputs of ``BatchStore``.

Exactness:

* Order-line files: monthly sums are a streaming aggregation in complete
  mode whose running state is in the state store; distinct orders and
  customers come from streaming deduplication, so a value seen again in a
  later file is not counted twice.
* Export files: each micro-batch is parsed with its own headers plus the
  headers of earlier batches, so a file split across batches still binds by
  name.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money_sum, percent, ratio, to_double
from orderlens.operators import breakdowns, trends
from orderlens.operators.prepare import clean_measures
from orderlens.sources.extracts import parse_extract_lines
from orderlens.streaming.batch_store import BatchStore
from orderlens.tables import EXTRACT_LINE_SCHEMA, ORDER_LINE_SCHEMA

TYPED_EXTRACT_SCHEMA = (
    "file_id bigint, line_no bigint, row_id bigint, order_id string, order_date date, "
    "ship_date date, ship_mode string, customer_id string, customer_name string, segment string, "
    "country string, city string, state string, postal_code string, region string, "
    "product_id string, category string, sub_category string, product_name string, "
    "sales double, quantity bigint, discount double, profit double"
)
QUARANTINE_SCHEMA = EXTRACT_LINE_SCHEMA
MONTHLY_SUMS_SCHEMA = "year_month string, _sales decimal(28,4), _profit decimal(28,4)"
KPI_SUMS_SCHEMA = "_sales decimal(28,4), _profit decimal(28,4), _order_sales decimal(28,4)"
NEW_KEYS_SCHEMA = "kind string, new_keys bigint"
LATE_PARTIAL_SCHEMA = (
    "year_month string, _on_time_sales decimal(28,4), on_time_lines bigint, late_lines bigint"
)
MAX_DATE_SCHEMA = "max_date date"

LATENESS_DAYS = 31


def _checkpoint(state_dir: str, query: str) -> str:
    return os.path.join(state_dir, "_checkpoints", query)


def _file_stream(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _run_available(writer, state_dir: str, query: str, every: str | None = None):
    """Process what has arrived and stop, or with ``every`` (such as ``"1 minute"``) keep
    running on that processing-time trigger and return the running query."""
    name = f"{query}-{zlib.crc32(state_dir.encode()):08x}"
    writer = writer.option("checkpointLocation", _checkpoint(state_dir, query)).queryName(name)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query {query} failed: {q.exception()}")
    return None


# --- export files -----------------------------------------------------------

def _parse_batch(store: BatchStore, batch: DataFrame, batch_id: int, headers_name: str):
    """Parse one micro-batch; returns typed lines, bad lines and the headers that came with it.

    Each header is stored once, with the batch it came in. Earlier headers are read only for
    files that a batch continues, so a batch costs the same however long the stream has run.
    """
    headers = batch.where(F.col("line_no") == 1).select("file_id", "line_no", "text")
    continued = batch.groupBy("file_id").agg(F.min("line_no").alias("_first")).where(F.col("_first") > 1)
    earlier = None
    if not continued.isEmpty():
        earlier = store.read(headers_name, EXTRACT_LINE_SCHEMA, before=batch_id).join(
            continued, "file_id", "left_semi")
    typed, bad = parse_extract_lines(batch, earlier)
    return typed, bad, headers


def update_extract_ingest(spark: SparkSession, source_dir: str, state_dir: str,
                          files_per_batch: int = 1, every: str | None = None):
    """Parse newly arrived export files into typed order lines and a quarantine."""
    store = BatchStore(spark, state_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        typed, bad, headers = _parse_batch(store, batch, batch_id, "ingest_headers")
        store.write("lines", typed, batch_id)
        store.write("quarantine", bad, batch_id)
        store.write("ingest_headers", headers, batch_id)
        batch.unpersist()

    stream = _file_stream(spark, source_dir, EXTRACT_LINE_SCHEMA, files_per_batch)
    return _run_available(stream.writeStream.foreachBatch(process), state_dir, "extract_ingest", every)


def current_ingested_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return BatchStore(spark, state_dir).read("lines", TYPED_EXTRACT_SCHEMA)


def current_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return BatchStore(spark, state_dir).read("quarantine", QUARANTINE_SCHEMA)


def update_watermarked_monthly_sales(spark: SparkSession, source_dir: str, state_dir: str,
                                     lateness_days: int = LATENESS_DAYS,
                                     files_per_batch: int = 1, every: str | None = None):
    """Monthly sales of arriving export files, reporting lines that arrive too late.

    A file's watermark is the latest order date of all earlier files minus
    ``lateness_days``; its lines dated before it are counted as late rather
    than dropped. Spark's own watermark would drop such rows silently, so the
    latest date is kept as per-batch state here instead.
    """
    store = BatchStore(spark, state_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        typed, _, headers = _parse_batch(store, batch, batch_id, "late_headers")
        dated = typed.where(F.col("order_date").isNotNull()).persist()
        seen = store.latest_before("max_date", MAX_DATE_SCHEMA, batch_id)
        seen_before = seen.agg(F.max("max_date")).scalar()
        earlier_files = Window.orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
        # One row per file of this micro-batch: bounded by files_per_batch.
        per_file = dated.groupBy("file_id").agg(F.max("order_date").alias("_file_max")).select(
            "file_id",
            F.date_sub(
                F.greatest(F.max("_file_max").over(earlier_files), seen_before), lateness_days
            ).alias("_watermark"),
        )
        marked = dated.join(F.broadcast(per_file), "file_id").withColumn(
            "_late", F.coalesce(F.col("order_date") < F.col("_watermark"), F.lit(False))
        )
        partial = marked.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
            money_sum(F.when(~F.col("_late"), F.col("sales"))).alias("_on_time_sales"),
            F.count_if(~F.col("_late")).alias("on_time_lines"),
            F.count_if(F.col("_late")).alias("late_lines"),
        )
        store.write("late_monthly", partial, batch_id)
        # The latest order date of all files so far: this batch's and the earlier state.
        store.write("max_date", dated.select(F.col("order_date").alias("max_date"))
                    .unionByName(seen).agg(F.max("max_date").alias("max_date")), batch_id)
        store.write("late_headers", headers, batch_id)
        dated.unpersist()
        batch.unpersist()

    stream = _file_stream(spark, source_dir, EXTRACT_LINE_SCHEMA, files_per_batch)
    return _run_available(stream.writeStream.foreachBatch(process), state_dir,
                          "watermarked_monthly_sales", every)


def current_watermarked_monthly_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    partials = BatchStore(spark, state_dir).read("late_monthly", LATE_PARTIAL_SCHEMA)
    return partials.groupBy("year_month").agg(
        to_double(F.sum("_on_time_sales")).alias("on_time_sales"),
        F.sum("on_time_lines").cast("bigint").alias("on_time_lines"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
    )


# --- order-line files -----------------------------------------------------

def update_monthly_running_total(spark: SparkSession, source_dir: str, state_dir: str,
                                 files_per_batch: int = 1, every: str | None = None):
    """Keep exact monthly sums current as order-line files arrive; late lines update old months."""
    store = BatchStore(spark, state_dir)
    stream = _file_stream(spark, source_dir, ORDER_LINE_SCHEMA, files_per_batch)
    monthly = breakdowns.monthly_sums(stream)
    writer = monthly.writeStream.outputMode("complete").foreachBatch(
        lambda snapshot, batch_id: store.write("monthly_sums", snapshot, batch_id)
    )
    return _run_available(writer, state_dir, "monthly_running_total", every)


def current_monthly_running_total(spark: SparkSession, state_dir: str) -> DataFrame:
    sums = BatchStore(spark, state_dir).latest("monthly_sums", MONTHLY_SUMS_SCHEMA)
    return trends.monthly_running_total_from_sums(sums)


def update_kpi_metrics(spark: SparkSession, source_dir: str, state_dir: str,
                       files_per_batch: int = 1, every: str | None = None):
    """Keep headline KPIs current as order-line files arrive, with exact distinct counts.

    Two queries share the source: a global streaming aggregation for the sums
    (complete mode), and a streaming deduplication of order ids and customer
    names whose newly seen keys are counted per batch. The deduplication
    state holds every distinct key, which exact counting requires; a cluster
    keeps it in the RocksDB state store.
    """
    store = BatchStore(spark, state_dir)
    stream = clean_measures(_file_stream(spark, source_dir, ORDER_LINE_SCHEMA, files_per_batch))
    sums = stream.agg(
        money_sum("sales").alias("_sales"),
        money_sum("profit").alias("_profit"),
        money_sum(F.when(F.col("order_id").isNotNull(), F.col("sales"))).alias("_order_sales"),
    )
    sums_query = _run_available(
        sums.writeStream.outputMode("complete").foreachBatch(
            lambda snapshot, batch_id: store.write("kpi_sums", snapshot, batch_id)),
        state_dir, "kpi_sums", every,
    )
    keys = (
        stream.select(F.lit("order").alias("kind"), F.col("order_id").alias("key"))
        .unionByName(stream.select(F.lit("customer").alias("kind"), F.col("customer_name").alias("key")))
        .where(F.col("key").isNotNull())
        .dropDuplicates(["kind", "key"])
    )

    def count_new(new_keys: DataFrame, batch_id: int) -> None:
        store.write("kpi_new_keys",
                    new_keys.groupBy("kind").agg(F.count(F.lit(1)).alias("new_keys")), batch_id)

    keys_query = _run_available(
        keys.writeStream.outputMode("append").foreachBatch(count_new), state_dir, "kpi_keys", every)
    return None if every is None else (sums_query, keys_query)


def current_kpi_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    store = BatchStore(spark, state_dir)
    keys = store.read("kpi_new_keys", NEW_KEYS_SCHEMA)
    orders = keys.where(F.col("kind") == "order").agg(F.sum("new_keys")).scalar()
    customers = keys.where(F.col("kind") == "customer").agg(F.sum("new_keys")).scalar()
    zero = F.lit(0).cast("decimal(28,4)")
    sums = store.latest("kpi_sums", KPI_SUMS_SCHEMA)
    totals = sums.agg(
        F.coalesce(F.max("_sales"), zero).alias("_sales"),
        F.coalesce(F.max("_profit"), zero).alias("_profit"),
        F.coalesce(F.max("_order_sales"), zero).alias("_order_sales"),
    ).select(
        "*",
        F.coalesce(orders, F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(customers, F.lit(0)).cast("bigint").alias("total_customers"),
    )
    return totals.select(
        to_double("_sales").alias("total_revenue"),
        to_double("_profit").alias("total_profit"),
        percent("_profit", "_sales").alias("profit_margin_pct"),
        "total_orders",
        "total_customers",
        ratio("_order_sales", "total_orders").alias("avg_order_value"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): after all files, the streamed results equal the batch ones.

STREAM_MONTHLY_RUNNING_TOTAL_SQL = trends.MONTHLY_RUNNING_TOTAL_SQL

STREAM_KPI_METRICS_SQL = breakdowns.KPI_METRICS_SQL
