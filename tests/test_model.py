from __future__ import annotations

import hashlib

import numpy as np
import pytest

from helpers import assert_same_rows, duck_rows, tables_dir
from orderlens.operators import model
from orderlens.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.train_test_split, model.TRAIN_TEST_SPLIT_SQL),
    (jobs.polynomial_features, model.POLYNOMIAL_FEATURES_SQL),
], ids=["train_test_split", "polynomial_features"])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, tables_dir(folder)), sql, tables_dir(folder))


def _numpy_fit(folder, features):
    sql = f"""SELECT f.*, s.split FROM ({model.POLYNOMIAL_FEATURES_SQL}) f
              POSITIONAL JOIN ({model.TRAIN_TEST_SPLIT_SQL}) s"""
    cols, rows = duck_rows(sql, folder)
    data = np.array([[float(v) for v in r[1:len(cols) - 1]] for r in rows])
    split = np.array([r[-1] for r in rows])
    names = cols[1:-1]
    x = data[:, [names.index(f) for f in features]]
    y = data[:, names.index("profit")]
    train = split == "train"
    a = np.column_stack([np.ones(train.sum()), x[train]])
    coef, *_ = np.linalg.lstsq(a, y[train], rcond=None)
    test = ~train
    pred = coef[0] + x[test] @ coef[1:]
    r2 = 1 - ((y[test] - pred) ** 2).sum() / ((y[test] - y[test].mean()) ** 2).sum()
    mae = np.abs(y[test] - pred).mean()
    return coef, r2, mae, int(train.sum()), int(test.sum())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_matches_numpy_least_squares(spark, folder):
    folder = tables_dir(folder)
    coef, r2, mae, n_train, n_test = _numpy_fit(folder, model.FEATURES)
    got = {r["term"]: r["coefficient"] for r in jobs.profit_model(spark, folder).collect()}
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
    for name, value in zip(model.FEATURES, coef[1:]):
        assert got[name] == pytest.approx(value, rel=1e-6, abs=1e-9)
    lin_coef, lin_r2, _, _, _ = _numpy_fit(folder, model.LINEAR_FEATURES)
    row = jobs.profit_regression(spark, folder).collect()[0]
    assert row["r2"] == pytest.approx(r2, rel=1e-6)
    assert row["mae"] == pytest.approx(mae, rel=1e-6)
    assert row["r2_linear"] == pytest.approx(lin_r2, rel=1e-6)
    assert (row["n_features"], row["n_train"], row["n_test"]) == (9, n_train, n_test)
    base = {r["term"]: r["coefficient"] for r in jobs.linear_baseline(spark, folder).collect()}
    assert base["r2_test"] == pytest.approx(lin_r2, rel=1e-6)
    assert base["sales"] == pytest.approx(lin_coef[1], rel=1e-6)


def _planted_lines(spark):
    """Lines whose profit is exactly 5 + 0.3 sales - 1.2 sales * discount + 2 quantity."""
    rows = []
    rid = 0
    for s in (10.0, 55.0, 120.0, 300.0, 800.0):
        for d in (0.0, 0.1, 0.2, 0.35, 0.5):
            for q in (1, 3, 7, 12):
                for order in range(3):
                    rid += 1
                    profit = 5 + 0.3 * s - 1.2 * s * d + 2 * q
                    rows.append((rid, f"O{rid}", f"P{order}", s, q, d, profit))
    return spark.createDataFrame(
        rows, "row_id long, order_id string, product_name string, sales double, quantity long, "
              "discount double, profit double")


def test_planted_polynomial_is_recovered(spark):
    lines = _planted_lines(spark)
    fitted = model.fit_profit_model(lines)
    assert fitted.intercept == pytest.approx(5, abs=1e-6)
    expect = {"sales": 0.3, "sales_discount": -1.2, "quantity": 2.0}
    for name, value in fitted.coefficients.items():
        assert value == pytest.approx(expect.get(name, 0.0), abs=1e-6)
    r2 = model.profit_regression(lines).collect()[0]["r2"]
    assert r2 == pytest.approx(1.0, abs=1e-9)


def test_planted_coefficients_effects_and_prices(spark):
    lines = _planted_lines(spark)
    top = model.model_coefficients(lines, n=3).collect()
    assert [(r["rank"], r.feature) for r in top] == [(1, "quantity"), (2, "sales_discount"), (3, "sales")]
    assert [r.coefficient for r in top] == pytest.approx([2, -1.2, 0.3], abs=1e-6)
    effects = {r.feature: r for r in model.coefficient_effects(lines).collect()}
    assert len(effects) == 9
    assert (effects["quantity"].direction, effects["sales_discount"].direction) == ("increases", "decreases")
    assert effects["sales_discount"].magnitude == pytest.approx(1.2, abs=1e-6)
    prices = model.what_if_scenarios(lines).where("sales = 100 AND quantity = 2 AND discount IN (0, 0.5)")
    got = {r.discount: r for r in prices.collect()}
    # 5 + 30 + 4, and 60 less at half price.
    assert (got[0.0].predicted_profit, got[0.5].predicted_profit) == pytest.approx((39, -21), abs=1e-5)
    assert (got[0.0].verdict, got[0.5].verdict) == ("PROFITABLE", "LOSS-MAKING")


def test_split_follows_the_digest(spark):
    for r in _planted_lines(spark).join(model.train_test_split(_planted_lines(spark)), "row_id").collect():
        digest = hashlib.md5(f"42|{r.order_id}|{r.product_name}|{r.quantity}".encode()).hexdigest()
        assert r.split == ("test" if int(digest[:8], 16) % 100 < 20 else "train")


def test_empty_split_fails_clearly(spark):
    lines = spark.createDataFrame(
        [(1, "O1", "P", float("nan"), 1, 0.1, 2.0)],
        "row_id long, order_id string, product_name string, sales double, quantity long, "
        "discount double, profit double")
    with pytest.raises(model.EmptySplitError):
        model.profit_regression(lines)
    with pytest.raises(model.EmptySplitError):
        model.fit_profit_model(lines)


def test_scoring_and_grid(spark):
    folder = tables_dir("sf0.01")
    coef, *_ = _numpy_fit(folder, model.FEATURES)
    scored = {r["scenario_id"]: r for r in jobs.score_orders(spark, folder).collect()}
    _, inputs = duck_rows("SELECT scenario_id, sales, discount, quantity FROM scoring_lines", folder)
    assert len(scored) == len(inputs)
    for sid, s, d, q in inputs:
        r = scored[sid]
        if s is None or d is None or q is None or s != s or d != d:
            assert r["predicted_profit"] is None and r["verdict"] is None
            continue
        terms = [s, d, q, s * s, s * d, s * q, d * d, d * q, q * q]
        pred = coef[0] + float(np.dot(coef[1:], terms))
        assert r["predicted_profit"] == pytest.approx(pred, rel=1e-6, abs=1e-6)
        assert r["verdict"] == ("PROFITABLE" if r["predicted_profit"] >= 0 else "LOSS-MAKING")
        assert r["predicted_margin_pct"] == (pytest.approx(100 * r["predicted_profit"] / s) if s > 0 else 0.0)
    grid = jobs.what_if_scenarios(spark, folder)
    assert grid.count() == 119000
    assert grid.select("sales", "discount", "quantity").distinct().count() == 119000
    one = grid.where("sales = 500 AND quantity = 3 AND discount = 0.2").collect()
    assert len(one) == 1
