"""Profit model: predict line profit from sales, discount and quantity.

The model is ordinary least squares with an intercept on the nine degree-2
terms of (sales, discount, quantity), fitted on a seeded 80/20 split of the
model-ready lines, beside a linear baseline on the three raw inputs.

* The split hashes each line's order id, product name and quantity, so it
  does not depend on partitioning and repeated lines land on the same side.
* Fitting aggregates the normal equations (sums of products of the ten
  terms, intercept included) in one pass; the driver solves the 10 x 10
  system, centred and scaled, with NumPy. The baseline is a block of the
  same sums, so both models and the split sizes cost one scan.
* Scoring is a plain column expression built from the fitted coefficients,
  so it runs inside generated code on any table of hypothetical lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.prepare import SQL_CLEAN_LINES, clean_measures

SPLIT_SEED = "42"
TEST_PERCENT = 20

LINEAR_FEATURES = ["sales", "discount", "quantity"]
FEATURES = [
    "sales", "discount", "quantity",
    "sales_sq", "sales_discount", "sales_quantity",
    "discount_sq", "discount_quantity", "quantity_sq",
]

PROFITABLE = "PROFITABLE"
LOSS_MAKING = "LOSS-MAKING"


class EmptySplitError(ValueError):
    """Raised when the training or the test side of the split has no rows."""


@dataclass(frozen=True)
class FittedModel:
    """Least-squares coefficients in original units."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self, sales: Column, discount: Column, quantity: Column) -> Column:
        terms = feature_terms(sales, discount, quantity)
        value = F.lit(self.intercept)
        for name, coef in self.coefficients.items():
            value = value + F.lit(coef) * terms[name]
        return value


def feature_terms(sales: Column, discount: Column, quantity: Column) -> dict[str, Column]:
    """The nine named degree-2 terms, in double."""
    s = sales.cast("double")
    d = discount.cast("double")
    q = quantity.cast("double")
    return {
        "sales": s, "discount": d, "quantity": q,
        "sales_sq": s * s, "sales_discount": s * d, "sales_quantity": s * q,
        "discount_sq": d * d, "discount_quantity": d * q, "quantity_sq": q * q,
    }


def model_ready_lines(lines: DataFrame) -> DataFrame:
    """Lines whose sales, discount, quantity and profit are all present (NaN counts as missing)."""
    return clean_measures(lines).where(
        F.col("sales").isNotNull() & F.col("discount").isNotNull()
        & F.col("quantity").isNotNull() & F.col("profit").isNotNull()
    )


def split_side(seed: str = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> Column:
    """``test`` or ``train`` from an MD5 of seed, order id, product name and quantity."""
    digest = F.md5(
        F.concat_ws("|", F.lit(seed), F.col("order_id"), F.col("product_name"),
                    F.col("quantity").cast("string"))
    )
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return F.when(bucket < test_percent, F.lit("test")).otherwise(F.lit("train"))


def with_split(lines: DataFrame) -> DataFrame:
    return model_ready_lines(lines).withColumn("split", split_side())


def train_test_split(lines: DataFrame) -> DataFrame:
    """Per model-ready line: its row id and split side."""
    return with_split(lines).select("row_id", "split")


def polynomial_features(lines: DataFrame) -> DataFrame:
    """Per model-ready line: the nine named terms and profit as the label."""
    terms = feature_terms(F.col("sales"), F.col("discount"), F.col("quantity"))
    return model_ready_lines(lines).select(
        "row_id", *[terms[name].alias(name) for name in FEATURES], "profit"
    )


def _features_and_split(lines: DataFrame) -> DataFrame:
    terms = feature_terms(F.col("sales"), F.col("discount"), F.col("quantity"))
    return with_split(lines).select(
        "split", *[terms[name].alias(name) for name in FEATURES], F.col("profit").alias("label")
    )


def _normal_equation_sums(lines: DataFrame, features: list[str]) -> dict:
    """One pass over the lines: the training side's sums of products, and both side counts.

    Partial sums are combined per task before the single-row merge, so the
    cost is one scan whatever the data size.
    """
    rows = _features_and_split(lines)
    train = F.col("split") == "train"
    terms = ["_one"] + features
    rows = rows.withColumn("_one", F.lit(1.0))
    aggs = [F.count_if(train).alias("n_train"), F.count_if(~train).alias("n_test")]
    for i, a in enumerate(terms):
        for b in terms[i:]:
            aggs.append(F.sum(F.when(train, F.col(a) * F.col(b))).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(F.when(train, F.col(a) * F.col("label"))).alias(f"xy_{a}"))
    return rows.agg(*aggs).collect()[0].asDict()


def _solve(sums: dict, features: list[str]) -> FittedModel:
    """Least squares from the sums of products, on centred and scaled features.

    Centring and scaling keep the system well conditioned although squared
    sales are about a million times larger than squared discounts; a
    rank-deficient system (a constant feature) gets the minimum-norm solution.
    """
    n = float(sums["n_train"])
    terms = ["_one"] + features

    def xx(a, b):
        i, j = sorted((terms.index(a), terms.index(b)))
        return float(sums[f"xx_{terms[i]}_{terms[j]}"] or 0.0)

    k = len(features)
    mean = np.array([xx("_one", f) / n for f in features])
    y_mean = float(sums["xy__one"] or 0.0) / n
    cov = np.array([[xx(a, b) / n for b in features] for a in features]) - np.outer(mean, mean)
    cxy = np.array([float(sums[f"xy_{a}"] or 0.0) / n for a in features]) - mean * y_mean
    scale = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    scale[scale == 0] = 1.0
    beta_scaled, *_ = np.linalg.lstsq(cov / np.outer(scale, scale), cxy / scale, rcond=1e-12)
    beta = beta_scaled / scale
    intercept = y_mean - float(mean @ beta)
    return FittedModel(float(intercept), {f: float(beta[i]) for i, f in enumerate(features[:k])})


def fit_models(lines: DataFrame) -> tuple[FittedModel, FittedModel, int, int]:
    """The profit model, the linear baseline and the split sizes, from one pass over the lines."""
    sums = _normal_equation_sums(lines, FEATURES)
    n_train, n_test = int(sums["n_train"]), int(sums["n_test"])
    if n_train == 0:
        raise EmptySplitError("the profit model has no training rows")
    return _solve(sums, FEATURES), _solve(sums, LINEAR_FEATURES), n_train, n_test


def _require_both_sides(n_train: int, n_test: int) -> None:
    if n_train == 0 or n_test == 0:
        raise EmptySplitError(
            f"the 80/20 split needs rows on both sides; got {n_train} training and {n_test} test rows"
        )


def fit_profit_model(lines: DataFrame, features: list[str] = FEATURES) -> FittedModel:
    """Fit least squares with intercept on the training side of the split."""
    if list(features) == LINEAR_FEATURES:
        return fit_models(lines)[1]
    sums = _normal_equation_sums(lines, list(features))
    if int(sums["n_train"]) == 0:
        raise EmptySplitError("the profit model has no training rows")
    return _solve(sums, list(features))


def _terms_frame(spark: SparkSession, model: FittedModel) -> DataFrame:
    rows = [("intercept", model.intercept)] + list(model.coefficients.items())
    return spark.createDataFrame(rows, "term string, coefficient double")


def profit_model(lines: DataFrame) -> DataFrame:
    """The fitted model's intercept and nine coefficients as ``(term, coefficient)``."""
    return _terms_frame(lines.sparkSession, fit_profit_model(lines))


def accuracy(lines: DataFrame, models: dict[str, FittedModel]) -> DataFrame:
    """One row over the test side: ``r2_<name>`` and ``mae_<name>`` of each model, and ``n_test``."""
    test = with_split(lines).where(F.col("split") == "test")
    mean = test.agg(F.avg(F.col("profit"))).scalar()
    dev = F.col("profit") - mean
    aggs = [
        F.count(F.lit(1)).alias("n_test"),
        F.sum(dev * dev).alias("_ss_tot"),
    ]
    for name, fitted in models.items():
        err = F.col("profit") - fitted.predict(F.col("sales"), F.col("discount"), F.col("quantity"))
        aggs += [F.sum(err * err).alias(f"_ss_{name}"), F.avg(F.abs(err)).alias(f"mae_{name}")]
    out = test.agg(*aggs)
    return out.select(
        "n_test",
        *[(F.lit(1.0) - F.try_divide(F.col(f"_ss_{name}"), F.col("_ss_tot"))).alias(f"r2_{name}")
          for name in models],
        *[f"mae_{name}" for name in models],
    )


def linear_baseline(lines: DataFrame) -> DataFrame:
    """Baseline coefficients on the raw inputs, plus an ``r2_test`` row holding its test R²."""
    _, baseline, n_train, n_test = fit_models(lines)
    _require_both_sides(n_train, n_test)
    r2 = accuracy(lines, {"base": baseline}).select(
        F.lit("r2_test").alias("term"), F.col("r2_base").alias("coefficient"))
    return _terms_frame(lines.sparkSession, baseline).unionByName(r2)


def profit_regression(lines: DataFrame, fitted: tuple | None = None) -> DataFrame:
    """Test accuracy of the profit model and of the linear baseline, with split sizes."""
    full, baseline, n_train, n_test = fitted or fit_models(lines)
    _require_both_sides(n_train, n_test)
    return accuracy(lines, {"full": full, "base": baseline}).select(
        F.col("r2_full").alias("r2"),
        F.col("mae_full").alias("mae"),
        F.col("r2_base").alias("r2_linear"),
        F.lit(len(FEATURES)).alias("n_features"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint").alias("n_test"),
    )


def model_coefficients(lines: DataFrame, n: int = 10, fitted: FittedModel | None = None) -> DataFrame:
    """The model's feature coefficients by descending magnitude, ties by name; at most ``n``."""
    model = fitted or fit_profit_model(lines)
    ranked = sorted(model.coefficients.items(), key=lambda kv: (-abs(kv[1]), kv[0]))[:n]
    rows = [(i + 1, name, coef) for i, (name, coef) in enumerate(ranked)]
    return lines.sparkSession.createDataFrame(rows, "rank int, feature string, coefficient double")


def coefficient_effects(lines: DataFrame, fitted: FittedModel | None = None) -> DataFrame:
    """Whether each feature raises or lowers predicted profit, and by how much per unit."""
    return model_coefficients(lines, fitted=fitted).select(
        "feature",
        "coefficient",
        F.when(F.col("coefficient") > 0, F.lit("increases")).otherwise(F.lit("decreases")).alias("direction"),
        F.abs("coefficient").alias("magnitude"),
    )


def score(scenarios: DataFrame, model: FittedModel) -> DataFrame:
    """Add predicted profit, predicted margin and a verdict to hypothetical lines.

    Inputs are used as given, even out of range; a missing or NaN input gives
    null outputs.
    """
    s, d, q = F.col("sales"), F.col("discount"), F.col("quantity")
    valid = (s.isNotNull() & ~F.isnan(s) & d.isNotNull() & ~F.isnan(d) & q.isNotNull())
    pred = F.when(valid, model.predict(s, d, q))
    return scenarios.withColumn("predicted_profit", pred).withColumns({
        "predicted_margin_pct": F.when(
            valid,
            F.when(s > 0, F.lit(100.0) * F.col("predicted_profit") / s).otherwise(F.lit(0.0)),
        ),
        "verdict": F.when(valid, F.when(F.col("predicted_profit") >= 0, F.lit(PROFITABLE))
                          .otherwise(F.lit(LOSS_MAKING))),
    })


def score_orders(lines: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Price every hypothetical line with the profit model fitted on ``lines``."""
    model = fit_profit_model(lines)
    return score(scenarios, model).select(
        "scenario_id", "predicted_profit", "predicted_margin_pct", "verdict"
    )


def slider_grid(spark: SparkSession) -> DataFrame:
    """Every slider setting: sales 10 to 5000 by 10, discount 0 to 0.8 by 0.05, quantity 1 to 14."""
    return (
        spark.range(1, 501)
        .select((F.col("id") * 10).cast("double").alias("sales"))
        .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(16))))
        .withColumn("_q", F.explode(F.sequence(F.lit(1), F.lit(14))))
        .select(
            "sales",
            (F.col("_k").cast("double") / F.lit(20.0)).alias("discount"),
            F.col("_q").cast("bigint").alias("quantity"),
        )
    )


def what_if_scenarios(lines: DataFrame) -> DataFrame:
    """Score the full slider grid (119,000 settings) with the profit model."""
    model = fit_profit_model(lines)
    return score(slider_grid(lines.sparkSession), model).select(
        "sales", "discount", "quantity", "predicted_profit", "predicted_margin_pct", "verdict"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the parts that are plain projections.

SQL_MODEL_READY = f"""
SELECT * FROM ({SQL_CLEAN_LINES})
WHERE sales IS NOT NULL AND discount IS NOT NULL AND quantity IS NOT NULL AND profit IS NOT NULL
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_id,
       CASE WHEN CAST('0x' || substr(md5(concat_ws('|', '42', order_id, product_name, CAST(quantity AS VARCHAR))), 1, 8) AS BIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM ({SQL_MODEL_READY})
"""

POLYNOMIAL_FEATURES_SQL = f"""
SELECT row_id, sales, discount, CAST(quantity AS DOUBLE) AS quantity,
       sales * sales AS sales_sq, sales * discount AS sales_discount,
       sales * CAST(quantity AS DOUBLE) AS sales_quantity, discount * discount AS discount_sq,
       discount * CAST(quantity AS DOUBLE) AS discount_quantity,
       CAST(quantity AS DOUBLE) * CAST(quantity AS DOUBLE) AS quantity_sq, profit
FROM ({SQL_MODEL_READY})
"""
