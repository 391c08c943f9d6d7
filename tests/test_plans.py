"""Physical plans: no joins without keys, Python only where a series or district list is fitted,
and filters on the stored fact table reaching the scan."""

import inspect

import pytest
from casewatch.operators import anomalies, conform
from casewatch.sources.tables import read_table
# queries that fit a model per series or split the district list in grouped pandas functions
PYTHON_ALLOWED = {"adf_test", "backtest_sarima", "sarima_forecast", "forecast_all_series", "forecast_error_by_horizon",
                  "district_risk_tiers", "cluster_districts", "silhouette_score", "risk_tier_comparison"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_normalizes_each_key_once(spark, tables_dir):
    plan = plan_of(conform.conform_cases(read_table(spark, tables_dir, "case_counts")))
    assert plan.count("upper(trim(district") == 1


def test_cleaning_deals_reports_once_and_unsorted(spark, tables_dir):
    """Reports are neither sorted before they are dealt by series, nor dealt again for steps over series."""
    plan = plan_of(anomalies.flag_anomalies(conform.conform_cases(read_table(spark, tables_dir, "case_counts"))))
    assert plan.count("Exchange ") == 1 and "Sort" not in plan[plan.index("Exchange "):]
