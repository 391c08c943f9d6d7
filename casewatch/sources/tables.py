"""Parquet tables of a data folder, each read by name with only the columns used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("case_counts", "districts", "model_scores", "stationarity_tests", "risk_assessments")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
