from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators.ordering import global_rank
from orderlens.operators.quantiles import exact_quantiles


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one value: the hot key must still rank exactly.
        value = 5.0 if i % 3 == 0 else float(rnd.randint(-50, 50))
        rows.append((f"k{i:05d}", value, rnd.randint(1, 4)))
    return rows


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_global_rank_matches_a_plain_sort(spark, reuse):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, value double, w long")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = global_rank(df, [F.col("value").desc(), F.col("key").asc()], weight="w",
                          num_partitions=7).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    cum = 0
    by_key = {r["key"]: r for r in got}
    assert len(by_key) == len(rows)
    for pos, (key, _, w) in enumerate(expected, start=1):
        cum += w
        r = by_key[key]
        assert (r["rank"], r["cum_weight"], r["total_rows"]) == (pos, cum, len(rows))
        assert r["total_weight"] == sum(x[2] for x in rows)


def test_exact_quantiles_match_linear_interpolation(spark):
    rows = _rows()
    values = [("a", r[1]) for r in rows] + [("b", float(i)) for i in range(7)] + [("c", 3.0)]
    df = spark.createDataFrame(values + [("a", None)], "g string, v double")
    got = {(r["g"], r["prob"]): r["quantile"]
           for r in exact_quantiles(df, "g", "v", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    for g in ("a", "b", "c"):
        xs = sorted(v for k, v in values if k == g)
        for q in (0.0, 0.25, 0.5, 0.75, 1.0):
            pos = q * (len(xs) - 1)
            lo = int(pos)
            hi = min(lo + 1, len(xs) - 1)
            want = xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)
            assert got[(g, q)] == pytest.approx(want)


def test_global_rank_carries_other_columns(spark):
    """Columns that only the ranked side needs must not change the ranges."""
    df = spark.range(400_000).selectExpr("xxhash64(id) AS k", "id AS w", "repeat('x', int(id % 50)) AS note")
    ranked = global_rank(df, [F.col("k").asc()], num_partitions=7).select("k", "rank", "note")
    ks = [r.k for r in ranked.orderBy("rank").select("k").collect()]
    assert ks == sorted(ks)
    assert ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()[:] == (1, 400_000, 400_000)
