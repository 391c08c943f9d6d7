"""Stored summaries of which facilities report, and questions answered from them alone.

Counting distinct facilities over any stretch of months would read all facts again each time. Instead,
one sketch of the facility names is stored per district and month. Sketches can be combined, a
name seen twice counts once, and they keep a bounded size however many facilities there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.schemas import flat_schema

#: Sketches have 2**14 registers: a standard error of 0.8%.
SKETCH_BITS = 14
MONTHS = 12

SUMMARY_SCHEMA = flat_schema("district string, cases bigint, month date").add("facilities", "binary")


def store_activity(facts: DataFrame, path: str) -> None:
    """Write a summary for every district and month of ``facts``, replacing the stored ones of these months.

    ``facts`` must hold all facts of its months. Other months keep their summaries, and
    summarizing a month again changes nothing.
    """
    summaries = facts.groupBy("month", "district").agg(F.sum("cases").alias("cases"), F.hll_sketch_agg("facility", SKETCH_BITS).alias("facilities"))
    (summaries.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def refresh_activity(facts: DataFrame, reports: DataFrame, path: str) -> None:
    """Renew the summaries of the months that new valid ``reports`` touch, from the current ``facts``."""
    store_activity(facts.join(reports.select("month").distinct(), "month", "left_semi"), path)


def active_facilities(spark: SparkSession, path: str, months: int = MONTHS) -> DataFrame:
    """Facilities with a fact in the ``months`` months up to each month, and the cases of these months.

    One row per district and month, and one for all districts (null). A name found in several districts
    counts once there. Reads the stored summaries only.
    """
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    latest = stored.agg(F.max("month")).scalar()
    counted = F.explode(F.sequence("month", F.least(latest, F.add_months("month", months - 1)), F.expr("INTERVAL 1 MONTH")))
    # Each summary counts in a year of months; there is one per district and month.
    return stored.select("district", "cases", "facilities", counted.alias("month")).groupingSets(
        [["district", "month"], ["month"]], "district", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("facilities")).alias("active_facilities"), F.sum("cases").alias("cases")).select(
        "district", "month", "active_facilities", "cases")
