"""Named queries over a data folder: each reads the Parquet tables it needs and runs one job.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``case_counts.parquet``, ``districts.parquet``, ``model_scores.parquet``,
``stationarity_tests.parquet`` and ``risk_assessments.parquet``, and returns a
DataFrame. Jobs that write tables, and queries that use a small intermediate
result several times, run part of their work while being built. Queries over the
case facts clean the raw feed first (``conform_cases``); a deployment that keeps the cleaned table written by
``casewatch.plans.ingest`` passes that table to the operators instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.operators import (anomalies, backtest, comparisons, conform, explore, history, incidence, level_shifts as shifts,
                                 outbreaks, reconcile, risk, scorecard, timeseries)
from casewatch.plans import activity, evaluate, publish, refresh
from casewatch.session import scratch_path
from casewatch.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_counts")


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_cases(_raw(spark, tables_dir))


# Cleaning and validation -------------------------------------------------------------

def conform_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facts(spark, tables_dir)


def quarantine_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.quarantine_case_reports(_raw(spark, tables_dir))


# Exploration ---------------------------------------------------------------------------

def filter_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.filter_cases(_facts(spark, tables_dir))


def case_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.case_listing(explore.filter_cases(_facts(spark, tables_dir)))


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.overview_kpis(_facts(spark, tables_dir))


def approx_overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.approx_overview_kpis(_facts(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.monthly_trend(explore.filter_cases(_facts(spark, tables_dir)))


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.month_over_month(explore.monthly_trend(_facts(spark, tables_dir)))


def month_over_month_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.month_over_month_by_disease(explore.monthly_series(_facts(spark, tables_dir)))


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.dimension_values(_facts(spark, tables_dir))


def selection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.selection_summary(explore.filter_cases(_facts(spark, tables_dir)))


def anomaly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.anomaly_count(explore.filter_cases(_facts(spark, tables_dir)))


def district_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.district_totals(explore.filter_cases(_facts(spark, tables_dir)))


def disease_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.disease_distribution(explore.filter_cases(_facts(spark, tables_dir)))


def dominant_diseases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.dominant_diseases(_facts(spark, tables_dir))


def dominant_diseases_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.dominant_diseases_by_district(_facts(spark, tables_dir))


def ranked_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.ranked_districts(_facts(spark, tables_dir))


def district_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.district_profile(_facts(spark, tables_dir))


def anomaly_rate_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.anomaly_rate_by_district(_facts(spark, tables_dir))


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.monthly_series(_facts(spark, tables_dir))


def eligible_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.eligible_series(explore.monthly_series(_facts(spark, tables_dir)))


def evaluated_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.evaluated_cases(_facts(spark, tables_dir),
                                   read_table(spark, tables_dir, "model_scores"))


def approx_case_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.approx_case_quantiles(_facts(spark, tables_dir))


def executive_summary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.executive_summary_by_year(_facts(spark, tables_dir))


# Scorecards ----------------------------------------------------------------------------

def _scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.latest_scorecard(read_table(spark, tables_dir, "model_scores"))


def latest_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scorecard(spark, tables_dir)


def best_model_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.best_model_listing(_scorecard(spark, tables_dir))


def unpivot_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.unpivot_scores(_scorecard(spark, tables_dir))


def overall_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.overall_best_model(_scorecard(spark, tables_dir))


def mean_model_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.mean_model_error(_scorecard(spark, tables_dir))


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.select_best_model(scorecard.unpivot_scores(_scorecard(spark, tables_dir)))


def build_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranking = explore.disease_ranking(_facts(spark, tables_dir))
    return scorecard.build_scorecard(scorecard.unpivot_scores(_scorecard(spark, tables_dir)), ranking)


def scorecard_winner_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.scorecard_winner_audit(read_table(spark, tables_dir, "model_scores"))


# District risk -------------------------------------------------------------------------

def _current_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.latest_risk_assessment(read_table(spark, tables_dir, "risk_assessments"),
                                       read_table(spark, tables_dir, "districts"))


def latest_risk_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current_risk(spark, tables_dir)


def risk_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_tier_counts(_current_risk(spark, tables_dir))


def risk_tier_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_tier_shares(_current_risk(spark, tables_dir))


def top_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.top_districts(_current_risk(spark, tables_dir), 5)


def district_risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.district_risk_tiers(explore.district_profile(_facts(spark, tables_dir)))


def cluster_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.cluster_districts(explore.district_profile(_facts(spark, tables_dir)))


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.silhouette_score(district_risk_tiers(spark, tables_dir))


def risk_tier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_tier_comparison(_current_risk(spark, tables_dir),
                                     district_risk_tiers(spark, tables_dir))


def intervention_priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.intervention_priorities(_current_risk(spark, tables_dir), _facts(spark, tables_dir), 2)


# Briefing ------------------------------------------------------------------------------


# Time series and backtests ---------------------------------------------------------------

def _disease_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.monthly_series(_facts(spark, tables_dir))


def sarima_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.sarima_forecast(_disease_series(spark, tables_dir))


def forecast_all_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.forecast_all_series(_facts(spark, tables_dir))


def adf_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.adf_test(_disease_series(spark, tables_dir))


def forecast_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.forecast_timeline(_disease_series(spark, tables_dir))


def backtest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest_features(_disease_series(spark, tables_dir))


def backtest_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest_linear(backtest_features(spark, tables_dir))


def backtest_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest_forest(backtest_features(spark, tables_dir))


def backtest_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest_boosted(backtest_features(spark, tables_dir))


def backtest_sarima(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest_sarima(_disease_series(spark, tables_dir))


# Anomalies, exports and whole jobs --------------------------------------------------------

def flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.flag_anomalies(_facts(spark, tables_dir))


def evaluate_forecast_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.evaluate_forecast_models(_facts(spark, tables_dir))


def refresh_dashboard_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.refresh_dashboard_tables(spark, _facts(spark, tables_dir),
                                            scratch_path(spark, "dashboard"))


# Data quality ---------------------------------------------------------------------------

def reporting_delay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.reporting_delay_by_month(_raw(spark, tables_dir))


def anomaly_flag_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.anomaly_flag_agreement(_facts(spark, tables_dir))


def month_over_month_by_district_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.month_over_month_by_district_disease(_facts(spark, tables_dir))


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.seasonal_profile(_facts(spark, tables_dir))


def reporting_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.reporting_completeness(_facts(spark, tables_dir))


def forecast_error_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.forecast_error_by_horizon(_disease_series(spark, tables_dir))


def facility_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.facility_outliers(_facts(spark, tables_dir))


# Revisions, outbreaks and rates ----------------------------------------------------------

def case_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.case_revision_history(_raw(spark, tables_dir))


def nowcast_monthly_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.nowcast_monthly_cases(_raw(spark, tables_dir))


def outbreak_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outbreaks.outbreak_episodes(_facts(spark, tables_dir))


def reconciled_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconciled_forecasts(_facts(spark, tables_dir))


def district_incidence_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidence.district_incidence_rates(_facts(spark, tables_dir), read_table(spark, tables_dir, "district_population"))


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.level_shifts(_facts(spark, tables_dir))


def active_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    summaries = scratch_path(spark, "activity")
    activity.store_activity(_facts(spark, tables_dir), summaries)
    return activity.active_facilities(spark, summaries)


def like_for_like_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.like_for_like_change(_facts(spark, tables_dir))


def facility_outliers_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.facility_outliers_exact(_facts(spark, tables_dir))


def model_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.model_track_record(read_table(spark, tables_dir, "model_scores"))


def risk_tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.risk_tier_changes(read_table(spark, tables_dir, "risk_assessments"))


# Files for the dashboard -----------------------------------------------------------------

def publish_dashboard_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = scratch_path(spark, "dashboard")
    publish.publish_dashboard_files(_facts(spark, tables_dir), _current_risk(spark, tables_dir), read_table(spark, tables_dir, "model_scores"),
                                    read_table(spark, tables_dir, "stationarity_tests"), folder)
    return publish.profile_dashboard_files(spark, folder)
