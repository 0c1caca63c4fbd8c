"""The refresh of all sales reports from raw export files."""
from __future__ import annotations

import duckdb
import pytest

from helpers import tables_dir
from orderlens.plans import refresh


def _export(spark, folder, rows):
    spark.createDataFrame(rows, "file_id long, line_no long, text string").write.parquet(f"{folder}/extract_lines.parquet")
    return str(folder)


def test_no_export_lines_at_all(spark, tmp_path):
    source, out = _export(spark, tmp_path, []), str(tmp_path / "out")
    assert refresh.refresh_sales_reports(spark, source, out).collect() == []
    assert refresh.newest_refresh(spark, out).startswith(out)
