"""Data profiling and quality checks of order lines.

The report is assembled from as few passes as possible: one aggregation for
shape, nulls, date span and moments; one grouping for duplicates; one for the
distinct values behind the quantiles. Nothing here rejects a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import storage
from orderlens.functions.columns import nan_to_null, parse_date
from orderlens.operators.prepare import (
    ENRICHED_COLUMNS,
    SQL_CLEAN_LINES,
    SQL_ENRICHED_LINES,
    SQL_PARSE_DATE,
    clean_measures,
    enrich_order_lines,
)
from orderlens.operators.quantiles import exact_quantiles
from orderlens.tables import ORDER_LINE_COLUMNS

SUMMARY_MEASURES = ["sales", "profit", "discount", "quantity"]
HISTOGRAM_MEASURES = ["sales", "profit", "discount"]
HISTOGRAM_BINS = 60
QUARTILES = [0.25, 0.5, 0.75]
# Rank accuracy of the approximate quantile sketch: 1 / accuracy of the count.
APPROX_ACCURACY = 10000


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def measure_values(lines: DataFrame, measures: list[str]) -> DataFrame:
    """Long form ``(measure, value)`` of the non-null values of the given measures, as double."""
    cleaned = clean_measures(lines).select(
        *[nan_to_null(F.col(m).cast("double")).alias(m) for m in measures]
    )
    return cleaned.unpivot([], measures, "measure", "value").where(F.col("value").isNotNull())


def table_shape(lines: DataFrame) -> DataFrame:
    """Row count of the lines and the column count of their enriched form."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(ENRICHED_COLUMNS)).alias("n_columns"),
    )


def missing_values(lines: DataFrame) -> DataFrame:
    """Null count per enriched column, listing only columns that have nulls."""
    enriched = enrich_order_lines(lines)
    counts = enriched.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ENRICHED_COLUMNS]
    )
    return counts.unpivot([], ENRICHED_COLUMNS, "column_name", "missing").where(
        F.col("missing") > 0
    )


def _duplicate_count(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that equal an earlier row in all ``columns``.

    Digests of all rows are counted first, 16 bytes each. Only rows whose digest occurs again
    are then compared in full, so the count is exact, but a row that is unique isn't
    shuffled. The repeated digests are saved to the shared folder, so that their size decides how they meet the rows.
    """
    # Zero and negative zero are equal, so they need equal digests.
    values = [F.col(name) + 0.0 if kind == "double" else F.col(name) for name, kind in df.select(*columns).dtypes]
    digests = {"_digest": F.xxhash64(*values), "_second": F.xxhash64(F.lit("second"), *values)}
    path = storage.new_run_dir(df.sparkSession, "repeated_rows")
    (df.select(*[digest.alias(name) for name, digest in digests.items()])
     .groupBy(*digests).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select(*digests).write.parquet(path))
    repeated = df.sparkSession.read.schema("_digest bigint, _second bigint").parquet(path)
    return (
        df.select(*columns).withColumns(digests).join(repeated, list(digests), "left_semi")
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    )


def duplicate_rows(lines: DataFrame) -> DataFrame:
    """Lines that repeat an earlier line in all stored columns (null equals null, NaN equals NaN)."""
    return _duplicate_count(lines, ORDER_LINE_COLUMNS)


def date_range(lines: DataFrame) -> DataFrame:
    """First and last valid order date of the lines; both null when none parses."""
    od = parse_date("order_date")
    return lines.agg(F.min(od).alias("date_min"), F.max(od).alias("date_max"))


def _moments(lines: DataFrame, measures: list[str]) -> DataFrame:
    """One row per measure (always present): n, mean, std, min, max over non-null values."""
    cleaned = clean_measures(lines).select(
        *[nan_to_null(F.col(m).cast("double")).alias(m) for m in measures]
    )
    aggs = []
    for m in measures:
        aggs += [
            F.count(m).alias(f"{m}__n"),
            F.avg(m).alias(f"{m}__mean"),
            F.stddev_samp(m).alias(f"{m}__std"),
            F.min(m).alias(f"{m}__min"),
            F.max(m).alias(f"{m}__max"),
        ]
    wide = cleaned.agg(*aggs)
    rows = ", ".join(
        f"'{m}', `{m}__n`, `{m}__mean`, `{m}__std`, `{m}__min`, `{m}__max`" for m in measures
    )
    return wide.selectExpr(f"stack({len(measures)}, {rows}) AS (measure, n, mean, std, min, max)")


def _with_quartiles(moments: DataFrame, quartiles: DataFrame) -> DataFrame:
    wide = quartiles.groupBy("measure").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name)
          for p, name in zip(QUARTILES, ["p25", "p50", "p75"])]
    )
    return moments.join(wide, "measure", "left").select(
        "measure", "n", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def numeric_summary(lines: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max of four measures."""
    quartiles = exact_quantiles(
        measure_values(lines, SUMMARY_MEASURES), "measure", "value", QUARTILES
    )
    return _with_quartiles(_moments(lines, SUMMARY_MEASURES), quartiles)


def approx_numeric_summary(lines: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """``numeric_summary`` with quartiles from a mergeable quantile sketch."""
    values = measure_values(lines, SUMMARY_MEASURES)
    sketch = values.groupBy("measure").agg(
        F.percentile_approx("value", QUARTILES, accuracy).alias("_q")
    )
    quartiles = sketch.select(
        "measure",
        F.posexplode("_q").alias("_i", "quantile"),
    ).select(
        "measure",
        F.element_at(F.array(*[F.lit(p) for p in QUARTILES]), F.col("_i") + 1).alias("prob"),
        "quantile",
    )
    return _with_quartiles(_moments(lines, SUMMARY_MEASURES), quartiles)


def typical_order_line(lines: DataFrame, discount: float = 0.2) -> DataFrame:
    """Default what-if scenario: median sales, truncated median quantity, a fixed discount."""
    medians = exact_quantiles(
        measure_values(lines, ["sales", "quantity"]), "measure", "value", [0.5]
    )
    return medians.agg(
        F.max(F.when(F.col("measure") == "sales", F.col("quantile"))).alias("sales"),
        F.max(F.when(F.col("measure") == "quantity", F.col("quantile"))).cast("bigint").alias("quantity"),
    ).withColumn("discount", F.lit(float(discount)))


def approx_typical_order_line(lines: DataFrame, discount: float = 0.2,
                              accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """``typical_order_line`` with sketch medians; each is a value present in the data."""
    cleaned = clean_measures(lines)
    return cleaned.agg(
        F.percentile_approx("sales", 0.5, accuracy).alias("sales"),
        F.percentile_approx(F.col("quantity").cast("double"), 0.5, accuracy)
        .cast("bigint").alias("quantity"),
    ).withColumn("discount", F.lit(float(discount)))


def histograms(lines: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins from min to max per measure, empty bins kept, the maximum in the last bin."""
    values = measure_values(lines, HISTOGRAM_MEASURES)
    bounds = (
        values.groupBy("measure")
        .agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
        .select(
            "measure",
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
            F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
        )
    )
    # One row per measure: a broadcast whose size is the number of measures.
    binned = values.join(F.broadcast(bounds), "measure").select(
        "measure",
        F.least(
            F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(float(bins))),
            F.lit(bins - 1),
        ).cast("int").alias("bin"),
    )
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("line_count"))
    frame = bounds.select("measure", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return frame.join(counts, ["measure", "bin"], "left").select(
        "measure",
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
    )


def dimension_values(lines: DataFrame) -> DataFrame:
    """Distinct order years, categories and regions, as offered by the dashboard filters."""
    pair = lambda dimension, value: F.struct(F.lit(dimension).alias("dimension"), value.alias("value"))
    pairs = F.array(pair("year", F.year(parse_date("order_date")).cast("string")),
                    pair("category", F.col("category")), pair("region", F.col("region")))
    return lines.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()


def correlation_matrix(lines: DataFrame, measures: list[str] = SUMMARY_MEASURES) -> DataFrame:
    """Pearson correlations, pair by pair over rows where both values are present.

    Built from co-moment aggregates with ``try_divide`` so a constant column
    yields null instead of an error; a pair also needs two rows and a
    non-constant range in both columns, which guards against the tiny
    non-zero variance that merging partial sums can leave on a constant.
    """
    cleaned = clean_measures(lines).select(
        *[nan_to_null(F.col(m).cast("double")).alias(m) for m in measures]
    )
    aggs = []
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i:]]
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a))
        xb = F.when(both, F.col(b))
        aggs += [
            F.count_if(both).alias(f"{a}_{b}_n"),
            F.regr_sxy(xb, xa).alias(f"{a}_{b}_sxy"),
            F.regr_sxx(xb, xa).alias(f"{a}_{b}_sxx"),
            F.regr_syy(xb, xa).alias(f"{a}_{b}_syy"),
            (F.min(xa) < F.max(xa)).alias(f"{a}_{b}_va"),
            (F.min(xb) < F.max(xb)).alias(f"{a}_{b}_vb"),
        ]
    wide = cleaned.agg(*aggs)
    corr = {}
    for a, b in pairs:
        defined = (F.col(f"{a}_{b}_n") >= 2) & F.col(f"{a}_{b}_va") & F.col(f"{a}_{b}_vb")
        value = F.lit(1.0) if a == b else F.try_divide(
            F.col(f"{a}_{b}_sxy"), F.sqrt(F.col(f"{a}_{b}_sxx") * F.col(f"{a}_{b}_syy"))
        )
        corr[(a, b)] = corr[(b, a)] = F.when(defined, value)
    rows = [
        F.struct(F.lit(v).alias("variable"), *[corr[(v, w)].alias(w) for w in measures])
        for v in measures
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _check_row(check, subject, value):
    return F.struct(
        (F.lit(check) if isinstance(check, str) else check).alias("check"),
        (F.lit(subject) if isinstance(subject, str) else subject).alias("subject"),
        value.cast("double").alias("value"),
    )


def quality_report(lines: DataFrame) -> DataFrame:
    """Shape, missing values, duplicates, order date span and numeric summary as ``(check, subject, value)``.

    Three passes: one aggregation for shape, nulls, date span and moments;
    one grouping for duplicates; one for the distinct values behind the
    quartiles.
    """
    enriched = enrich_order_lines(lines)
    measures = {m: F.col(m).cast("double") for m in SUMMARY_MEASURES}
    moments = []
    for m, c in measures.items():
        moments += [F.count(c).alias(f"{m}__count"), F.avg(c).alias(f"{m}__mean"),
                    F.stddev_samp(c).alias(f"{m}__std"), F.min(c).alias(f"{m}__min"),
                    F.max(c).alias(f"{m}__max")]
    single = enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.unix_date(F.min("order_date")).alias("date_min"),
        F.unix_date(F.max("order_date")).alias("date_max"),
        *[F.count_if(F.col(c).isNull()).alias(f"missing__{c}") for c in ENRICHED_COLUMNS],
        *moments,
    )
    stats = ["count", "mean", "std", "min", "max"]
    one_pass = single.select(
        F.explode(
            F.array(
                _check_row("rows", "table", F.col("rows")),
                _check_row("columns", "table", F.lit(len(ENRICHED_COLUMNS))),
                _check_row("date_min", "order_date", F.col("date_min")),
                _check_row("date_max", "order_date", F.col("date_max")),
                *[_check_row("missing", c, F.col(f"missing__{c}")) for c in ENRICHED_COLUMNS],
                *[_check_row(stat, m, F.col(f"{m}__{stat}")) for m in SUMMARY_MEASURES for stat in stats],
            )
        ).alias("_r")
    ).select("_r.*").where((F.col("check") != "missing") | (F.col("value") > 0))
    duplicates = _duplicate_count(enriched, ENRICHED_COLUMNS).select(
        F.explode(F.array(_check_row("duplicates", "table", F.col("duplicate_rows")))).alias("_r")
    ).select("_r.*")
    # One row per measure and quartile, present even when a measure has no values.
    names = ["p25", "p50", "p75"]
    slots = single.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.lit(m).alias("subject"), F.lit(q).alias("prob"))
        for m in SUMMARY_MEASURES for q, name in zip(QUARTILES, names)
    ])).alias("_s")).select("_s.*")
    quartiles = exact_quantiles(
        measure_values(lines, SUMMARY_MEASURES), "measure", "value", QUARTILES
    ).withColumnRenamed("measure", "subject")
    quartile_rows = slots.join(quartiles, ["subject", "prob"], "left").select(
        "check", "subject", F.col("quantile").cast("double").alias("value")
    )
    return _union_all([one_pass, duplicates, quartile_rows])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 27 AS n_columns FROM order_lines"

MISSING_VALUES_SQL = f"""
SELECT column_name, missing FROM (
  UNPIVOT (SELECT {', '.join(f'count(*) - count({c}) AS {c}' for c in ENRICHED_COLUMNS)}
           FROM ({SQL_ENRICHED_LINES}))
  ON COLUMNS(*) INTO NAME column_name VALUE missing)
WHERE missing > 0
"""

DUPLICATE_ROWS_SQL = """
SELECT (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
       AS duplicate_rows
"""

DATE_RANGE_SQL = f"""
SELECT min({SQL_PARSE_DATE.format(c='order_date')}) AS date_min,
       max({SQL_PARSE_DATE.format(c='order_date')}) AS date_max
FROM order_lines
"""

SQL_MEASURE_VALUES = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM ({SQL_CLEAN_LINES}) WHERE {m} IS NOT NULL"
    for m in SUMMARY_MEASURES
)

NUMERIC_SUMMARY_SQL = f"""
SELECT m.measure, coalesce(n, 0) AS n, mean, std, min, p25, p50, p75, max
FROM (VALUES ('sales'), ('profit'), ('discount'), ('quantity')) m(measure)
LEFT JOIN (SELECT measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
                  min(value) AS min, quantile_cont(value, 0.25) AS p25,
                  quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
                  max(value) AS max
           FROM ({SQL_MEASURE_VALUES}) GROUP BY measure) s USING (measure)
"""

TYPICAL_ORDER_LINE_SQL = f"""
SELECT quantile_cont(sales, 0.5) AS sales, CAST(trunc(quantile_cont(quantity, 0.5)) AS BIGINT) AS quantity,
       0.2 AS discount
FROM ({SQL_CLEAN_LINES})
"""

HISTOGRAMS_SQL = f"""
WITH v AS (SELECT measure, value FROM ({SQL_MEASURE_VALUES}) WHERE measure <> 'quantity'),
b AS (SELECT measure, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM v GROUP BY measure),
c AS (SELECT v.measure, CAST(least(floor((value - lo) / (hi - lo) * 60.0), 59) AS INTEGER) AS bin,
             count(*) AS line_count
      FROM v JOIN b USING (measure) GROUP BY 1, 2)
SELECT b.measure, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 60.0) AS lower,
       lo + (g.bin + 1) * ((hi - lo) / 60.0) AS upper, coalesce(c.line_count, 0) AS line_count
FROM b CROSS JOIN range(0, 60) g(bin) LEFT JOIN c ON c.measure = b.measure AND c.bin = g.bin
"""

DIMENSION_VALUES_SQL = f"""
SELECT DISTINCT dimension, value FROM (
  SELECT 'year' AS dimension, CAST(year({SQL_PARSE_DATE.format(c='order_date')}) AS VARCHAR) AS value FROM order_lines
  UNION ALL SELECT 'category', category FROM order_lines
  UNION ALL SELECT 'region', region FROM order_lines)
WHERE value IS NOT NULL
"""


def _sql_corr(a: str, b: str) -> str:
    if a == b:
        return (f"CASE WHEN count({a}) >= 2 AND min({a}) < max({a}) THEN 1.0 END")
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
        f"AND min({a}) FILTER (WHERE {both}) < max({a}) FILTER (WHERE {both}) "
        f"AND min({b}) FILTER (WHERE {both}) < max({b}) FILTER (WHERE {both}) "
        f"THEN corr({b}, {a}) END"
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{v}' AS variable, "
    + ", ".join(f"{_sql_corr(v, w)} AS {w}" for w in SUMMARY_MEASURES)
    + f" FROM (SELECT CAST(sales AS DOUBLE) AS sales, profit, discount, CAST(quantity AS DOUBLE) AS quantity FROM ({SQL_CLEAN_LINES}))"
    for v in SUMMARY_MEASURES
)

_SQL_SUMMARY_ROWS = " UNION ALL ".join(
    f"SELECT '{name}', measure, CAST({stat} AS DOUBLE) FROM ({NUMERIC_SUMMARY_SQL})"
    for stat, name in zip(["n", "mean", "std", "min", "p25", "p50", "p75", "max"],
                          ["count", "mean", "std", "min", "p25", "p50", "p75", "max"])
)

QUALITY_REPORT_SQL = f"""
WITH e AS ({SQL_ENRICHED_LINES})
SELECT 'rows' AS "check", 'table' AS subject, CAST(count(*) AS DOUBLE) AS value FROM e
UNION ALL SELECT 'columns', 'table', 27.0
UNION ALL SELECT 'date_min', 'order_date', CAST(min(order_date) - DATE '1970-01-01' AS DOUBLE) FROM e
UNION ALL SELECT 'date_max', 'order_date', CAST(max(order_date) - DATE '1970-01-01' AS DOUBLE) FROM e
UNION ALL SELECT 'missing', column_name, CAST(missing AS DOUBLE) FROM ({MISSING_VALUES_SQL})
UNION ALL SELECT 'duplicates', 'table',
  CAST((SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT * FROM e)) AS DOUBLE)
UNION ALL {_SQL_SUMMARY_ROWS}
"""
