"""Jobs that derive several tables from the facts: their values, and that they read the facts once."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from casewatch.operators import backtest, explore, risk
from casewatch.plans import evaluate, refresh

FACTS = "district string, disease string, facility string, month date, year int, period string, cases bigint, is_anomaly boolean"


@pytest.fixture
def facts(spark):
    """Made-up counts: three districts, two diseases, 40 months; FLU outnumbers MEASLES."""
    rows = []
    for d, district in enumerate(["NORTH", "SOUTH", "WEST"], start=1):
        for disease, level in (("FLU", 100), ("MEASLES", 30)):
            for t in range(40):
                month = dt.date(2020 + t // 12, t % 12 + 1, 1)
                cases = d * d * (level + t + (t % 12) * 3 + (7 * t) % 5)
                rows.append((district, disease, f"{district} CLINIC", month, month.year, month.strftime("%Y-%m"), cases, False))
    return spark.createDataFrame(rows, FACTS)


@pytest.fixture
def counted(spark, facts):
    """The facts, and how many of their rows have been read."""
    rows_read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return facts.mapInPandas(count, facts.schema), rows_read


def test_facts_are_read_once(spark, counted):
    facts, rows_read = counted
    current = spark.createDataFrame([("NORTH", "high"), ("EAST", "high"), ("WEST", "low")], "district string, risk_tier string")
    pairs = {(r.district, r.disease, r.disease_rank) for r in risk.intervention_priorities(current, facts).collect()}
    assert pairs == {(d, s, k) for d in ("NORTH", "EAST") for k, s in ((1, "FLU"), (2, "MEASLES"))}
    assert rows_read.value == 240
    assert explore.executive_summary_by_year(facts).count() == 4
    assert rows_read.value == 480
    evaluate.evaluate_forecast_models(facts).collect()
    assert rows_read.value == 720


def test_scorecard_holds_every_models_errors(facts):
    series = explore.monthly_series(facts)
    features = backtest.backtest_features(series)
    predicted = defaultdict(list)
    for df in (backtest.backtest_linear(features), backtest.backtest_forest(features),
               backtest.backtest_boosted(features), backtest.backtest_sarima(series)):
        for r in df.collect():
            predicted[r.disease, r.model].append((r.actual, r.predicted))
    rmse = {k: math.sqrt(sum((a - p) ** 2 for a, p in v) / len(v)) for k, v in predicted.items()}
    assert len(rmse) == 8 and all(len(v) == 6 for v in predicted.values())
    card = {r.disease: r for r in evaluate.evaluate_forecast_models(facts).collect()}
    assert sorted(card) == ["FLU", "MEASLES"]
    for (disease, model), value in rmse.items():
        assert card[disease][f"{model.lower()}_rmse"] == pytest.approx(value, rel=1e-6)
    for disease, row in card.items():
        assert row.best_model == min((m for d, m in rmse if d == disease), key=lambda m: rmse[disease, m])


def test_refresh_replaces_all_dashboard_tables(spark, facts, tmp_path):
    for _ in range(2):
        manifest = {r.table_name: r.n_rows for r in refresh.refresh_dashboard_tables(spark, facts, str(tmp_path)).collect()}
        assert manifest == {"district_risk": 3, "dominant_diseases": 2, "scorecard": 2, "stationarity": 2}
    totals = defaultdict(int)
    for r in facts.collect():
        totals[r.district] += r.cases
        totals[r.disease] += r.cases
    stored = spark.read.parquet(f"{tmp_path}/district_risk").collect()
    assert {r.district: (r.total_cases, r.risk_tier) for r in stored} == {
        "NORTH": (totals["NORTH"], "low"), "SOUTH": (totals["SOUTH"], "medium"), "WEST": (totals["WEST"], "high")}
    ranked = spark.read.parquet(f"{tmp_path}/dominant_diseases").collect()
    assert {(r.rank, r.disease, r.total_cases) for r in ranked} == {
        (1, "FLU", totals["FLU"]), (2, "MEASLES", totals["MEASLES"])}


def test_tier_comparison_keeps_districts_of_either_side(spark):
    schema = "district string, risk_tier string, total_cases bigint"
    assessed = spark.createDataFrame([("A", "high", 9), ("B", "low", 1), ("C", None, 5), ("D", "low", 2)], schema)
    computed = spark.createDataFrame([("A", "high", 8), ("B", "medium", 4), ("C", "low", 3), ("E", "low", 1)], schema)
    assert sorted(map(tuple, risk.risk_tier_comparison(assessed, computed).collect())) == [
        ("A", "high", 9, "high", 8, True), ("B", "low", 1, "medium", 4, False), ("C", None, 5, "low", 3, None),
        ("D", "low", 2, None, None, None), ("E", None, None, "low", 1, None)]
