"""Shared test helpers: data folders, a local session, and comparison with DuckDB SQL."""
from __future__ import annotations

import math
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def new_session():
    scratch = tempfile.mkdtemp(prefix="orderlens-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("orderlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def duck_rows(sql: str, folder: str, names=("order_lines", "selections", "scoring_lines", "extract_lines")):
    con = duckdb.connect()
    for name in names:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.sql(sql)
    return result.columns, result.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)) and type(v).__name__ == "Decimal":
        return _norm(float(v))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if type(a).__name__ == "Decimal" or type(b).__name__ == "Decimal":
        return _close(float(a), float(b))
    if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False):
    """Compare a Spark result with DuckDB SQL: same columns, same rows (floats to 1e-9)."""
    cols, expected = duck_rows(sql, folder)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            assert _close(x, y), (a, e)
