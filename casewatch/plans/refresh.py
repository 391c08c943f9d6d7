"""Offline refresh: rewrite the tables the dashboard reads from the clean facts.

Four tables are replaced: district risk tiers (with each district's
profile), the dominant diseases, the model scorecard, and the stationarity
tests. The job returns a small manifest of what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.operators import explore, risk, timeseries
from casewatch.plans.evaluate import write_scorecard
from casewatch.session import shared_dir


def refresh_dashboard_tables(spark: SparkSession, facts: DataFrame, out_dir: str) -> DataFrame:
    """Recompute and replace the dashboard's derived tables under ``out_dir``."""
    shared_dir(spark)
    # the facts feed four tables: compute them once and cut the lineage
    facts = facts.checkpoint(eager=True)
    base = out_dir.rstrip("/")
    profile = explore.district_profile(facts)
    tiers = risk.district_risk_tiers(profile).select("district", "risk_tier")
    district_risk = profile.join(tiers, "district", "left")
    district_risk.write.mode("overwrite").parquet(f"{base}/district_risk")
    explore.dominant_diseases(facts).write.mode("overwrite").parquet(f"{base}/dominant_diseases")
    timeseries.adf_test(explore.monthly_series(facts)).withColumn(
        "tested_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{base}/stationarity")
    write_scorecard(spark, facts, f"{base}/scorecard")
    manifest = None
    for name in ("district_risk", "dominant_diseases", "scorecard", "stationarity"):
        part = spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(f"{base}/{name}").alias("path"), "n_rows")
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest
