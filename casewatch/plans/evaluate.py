"""Backtest job: features, four model families, scores, and a new wide scorecard with winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.operators import backtest, explore, scorecard
from casewatch.session import shared_dir

SCORECARD_COLUMNS = ("disease_code", "disease", *scorecard.SCORE_COLUMNS, "best_model")


def evaluate_forecast_models(facts: DataFrame, holdout: int = 6, seed: int = 42) -> DataFrame:
    """Hold-out RMSE, MAE and R-squared of LR, RF, XGB (boosted trees) and SARIMA per disease.

    Returns the wide scorecard: code from the disease's case rank, the twelve
    scores, and the lowest-RMSE model as winner. The facts are read once, into
    the monthly series that everything else is derived from.
    """
    shared_dir(facts.sparkSession)
    series = explore.monthly_series(facts).checkpoint(eager=True)
    features = backtest.backtest_features(series, holdout).checkpoint(eager=True)
    predictions = (backtest.backtest_linear(features)
                   .unionByName(backtest.backtest_forest(features, seed))
                   .unionByName(backtest.backtest_boosted(features, seed))
                   .unionByName(backtest.backtest_sarima(series, holdout)))
    scores = scorecard.regression_metrics(predictions).select("disease", "model", "rmse", "mae", "r2")
    return scorecard.build_scorecard(scores, explore.disease_ranking(series))


def write_scorecard(spark: SparkSession, facts: DataFrame, path: str, holdout: int = 6) -> DataFrame:
    """Run the backtest and replace the scorecard table at ``path``; returns the stored table."""
    card = evaluate_forecast_models(facts, holdout).withColumn("run_at", F.current_timestamp())
    card.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
