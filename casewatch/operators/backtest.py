"""Forecast-model backtests: shared features and split, four model families, hold-out predictions.

Each series keeps its last ``holdout`` months for testing. The three
machine-learning families are single pooled MLlib models trained on every
series at once, with level features and target divided by the series' mean
training cases so that large and small diseases share one scale; the
seasonal ARIMA family is fitted per series on its training months. Lagged
actuals as features make every family a one-step-ahead forecaster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.schemas import flat_schema
from casewatch.session import shared_dir
from casewatch.operators.timeseries import fill_gaps, spread_series

LEVEL_FEATURES = ("lag1", "lag2", "lag3", "lag12", "mean3")
TIME_FEATURES = ("t", "month_sin", "month_cos")
PREDICTION_COLUMNS = ("disease", "model", "month", "actual", "predicted")


def backtest_features(series: DataFrame, holdout: int = 6, min_points: int = 18) -> DataFrame:
    """Per disease and month: time index, month cycle, lags 1-3 and 12, their mean, and the split."""
    filled = fill_gaps(series, ("disease",), min_points)
    w = Window.partitionBy("disease").orderBy("month")
    cycle = 2.0 * math.pi * F.month("month") / 12.0
    lags = {f"lag{k}": F.lag("cases", k).over(w).cast("double") for k in (1, 2, 3, 12)}
    from_end = F.row_number().over(Window.partitionBy("disease").orderBy(F.desc("month")))
    df = filled.select(
        "disease", "month", (F.row_number().over(w) - 1).cast("int").alias("t"),
        F.sin(cycle).alias("month_sin"), F.cos(cycle).alias("month_cos"),
        *[c.alias(n) for n, c in lags.items()], F.col("cases").cast("double").alias("cases"),
        F.when(from_end <= holdout, F.lit("test")).otherwise(F.lit("train")).alias("split"))
    mean3 = (F.col("lag1") + F.col("lag2") + F.col("lag3")) / 3.0
    return df.where(F.col("t") >= 12).select(
        "disease", "month", "t", "month_sin", "month_cos", "lag1", "lag2", "lag3", "lag12",
        mean3.alias("mean3"), "cases", "split")


def _scaled(features: DataFrame) -> DataFrame:
    """Features with level columns and target divided by the series' mean training cases."""
    scale = F.avg(F.when(F.col("split") == "train", F.col("cases"))).over(Window.partitionBy("disease"))
    df = features.withColumn("scale", scale).where(F.col("scale").isNotNull() & (F.col("scale") != 0))
    return df.select("*", *[(F.col(c) / F.col("scale")).alias(f"{c}_s") for c in LEVEL_FEATURES],
                     (F.col("cases") / F.col("scale")).alias("label"))


def _pooled(features: DataFrame, estimator, model_name: str) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    inputs = list(TIME_FEATURES) + [f"{c}_s" for c in LEVEL_FEATURES]
    shared_dir(features.sparkSession)
    # MLlib passes over its input several times; the pooled table (one row per disease and
    # month) is computed once here instead of once per pass
    data = VectorAssembler(inputCols=inputs, outputCol="features").transform(_scaled(features)).checkpoint()
    model = estimator.setFeaturesCol("features").setLabelCol("label").fit(
        data.where(F.col("split") == "train"))
    scored = model.transform(data.where(F.col("split") == "test"))
    return scored.select("disease", F.lit(model_name).alias("model"), "month",
                         F.col("cases").alias("actual"),
                         (F.col("prediction") * F.col("scale")).alias("predicted"))


def backtest_linear(features: DataFrame) -> DataFrame:
    """Hold-out predictions of one pooled linear regression with intercept (model LR)."""
    from pyspark.ml.regression import LinearRegression

    return _pooled(features, LinearRegression(fitIntercept=True, regParam=0.0), "LR")


def backtest_forest(features: DataFrame, seed: int = 42, num_trees: int = 100) -> DataFrame:
    """Hold-out predictions of one pooled random forest of regression trees (model RF)."""
    from pyspark.ml.regression import RandomForestRegressor

    return _pooled(features, RandomForestRegressor(numTrees=num_trees, maxDepth=6, seed=seed), "RF")


def backtest_boosted(features: DataFrame, seed: int = 42, rounds: int = 100) -> DataFrame:
    """Hold-out predictions of pooled gradient-boosted trees, the XGB family of the scorecard.

    A monthly backtest trains on a few dozen months per disease, so the
    ensemble is kept shallow (depth 2), slow (step 0.05) and subsampled;
    deeper trees fit the training months and lose on the hold-out.
    """
    from pyspark.ml.regression import GBTRegressor

    model = GBTRegressor(maxIter=rounds, maxDepth=2, stepSize=0.05, subsamplingRate=0.8,
                         minInstancesPerNode=5, seed=seed)
    return _pooled(features, model, "XGB")


def backtest_sarima(series: DataFrame, holdout: int = 6, min_points: int = 18) -> DataFrame:
    """One-step-ahead hold-out predictions of seasonal ARIMA fitted on each training period.

    Coefficients come from the months before the test period only; each
    test month is then predicted from all actual values before it with the
    coefficients held fixed. A failed fit leaves that disease's predictions null.
    """
    filled = fill_gaps(series, ("disease",), min_points)
    schema = flat_schema("disease string, model string, month date, actual double, predicted double")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        from casewatch.functions import sarima

        pdf = pdf.sort_values("month")
        y = pdf["cases"].to_numpy(dtype=float)
        test = pdf.iloc[-holdout:]
        predicted = np.full(len(test), np.nan)
        try:
            coef = sarima.fit(y[:-holdout])
            steps = sarima.one_step_predictions(y, coef)
            predicted = steps[-holdout:] if len(steps) >= holdout else predicted
        except (ValueError, FloatingPointError, np.linalg.LinAlgError):
            pass
        if not np.all(np.isfinite(predicted)):
            predicted = np.full(len(test), np.nan)
        return pd.DataFrame({"disease": test["disease"].to_numpy(), "model": "SARIMA",
                             "month": test["month"].to_numpy(), "actual": test["cases"].to_numpy(),
                             "predicted": predicted})

    return spread_series(filled, ("disease",)).select(
        "disease", "month", F.col("cases").cast("double").alias("cases")).groupBy("disease").applyInPandas(
            run, schema).select(
            "disease", "model", "month", "actual",
            F.when(~F.isnan("predicted"), F.col("predicted")).alias("predicted"))


def _features_sql() -> str:
    from casewatch.operators.timeseries import FILLED_SERIES_SQL

    return FILLED_SERIES_SQL + """,
lagged AS (
  SELECT disease, month,
         CAST(row_number() OVER w - 1 AS INTEGER) AS t,
         sin(2 * pi() * month(month) / 12.0) AS month_sin, cos(2 * pi() * month(month) / 12.0) AS month_cos,
         CAST(lag(cases, 1) OVER w AS DOUBLE) AS lag1, CAST(lag(cases, 2) OVER w AS DOUBLE) AS lag2,
         CAST(lag(cases, 3) OVER w AS DOUBLE) AS lag3, CAST(lag(cases, 12) OVER w AS DOUBLE) AS lag12,
         CAST(cases AS DOUBLE) AS cases,
         CASE WHEN row_number() OVER (PARTITION BY disease ORDER BY month DESC) <= 6
              THEN 'test' ELSE 'train' END AS split
  FROM filled WINDOW w AS (PARTITION BY disease ORDER BY month))
SELECT disease, month, t, month_sin, month_cos, lag1, lag2, lag3, lag12, (lag1 + lag2 + lag3) / 3 AS mean3,
       cases, split
FROM lagged WHERE t >= 12"""


BACKTEST_FEATURES_SQL = _features_sql()
