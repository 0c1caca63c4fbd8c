from __future__ import annotations

import os
import tempfile

import pytest

from helpers import tables_dir
from orderlens.__main__ import available_jobs, main


def test_lists_every_job():
    names = available_jobs()
    assert {"kpi_metrics", "region_category_segment", "selection_kpis"} <= set(names)
    assert not any(name.startswith("_") for name in names)


def test_prints_and_writes(spark, capsys):
    main(["table_shape", tables_dir("sf0.001"), "--rows", "1"])
    assert "n_rows" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "rcs")
    main(["region_category_segment", tables_dir("sf0.001"), "--out", out, "--format", "parquet"])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["region_category_segment", tables_dir("sf0.001"), "--out", out, "--format", "parquet"])
