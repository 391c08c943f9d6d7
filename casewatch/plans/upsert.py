"""Merging newly arrived reports into the stored fact table: the latest report of a grain wins.

A batch touches a few years. Only those year partitions are scanned, merged
with the batch's valid reports by the same latest-per-grain rule that builds
the table, and written back with dynamic partition overwrite; other years
stay untouched. Because "latest report per grain" gives the same answer
however often a report is seen, applying a batch again leaves the same table.
Rejected reports are stored per batch, so a rerun replaces its own
quarantine rows instead of adding more.

Surviving a stop part-way: the merged partitions are first written in full to a
staging table of their own beside the fact table, then marked staged, and only
then are partitions of the fact table replaced. Replacing one deletes the old
folder before moving the new one in, so a stop in that step can leave a year
missing. Every merge therefore starts by copying whatever an earlier one left
staged, and then merges its own batch anew. Which batch was stopped does not matter, so
batch numbers may start again, as they do when a stream gets a new checkpoint.
Merges into one table run one after another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from casewatch.functions.schemas import flat_schema
from casewatch.operators.conform import GRAIN, latest_per_grain, quarantine_case_reports, valid_reports
from casewatch.plans.ingest import read_facts, write_facts

#: Starts the names of merges that stage the whole fact table.
WHOLE = "whole-"
MARK = flat_schema("merge string, state string")


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException:
        return False


def _merge_folder(facts_path: str) -> str:
    """Where merges keep staged partitions and their progress: beside the fact table."""
    return f"{facts_path.rstrip('/')}-merge"


def _mark(spark: SparkSession, facts_path: str, merge: str, state: str) -> None:
    """Note that a merge reached a state; notes are only added, so none can be lost half way."""
    spark.createDataFrame([(merge, state)], MARK).coalesce(1).write.mode("append").parquet(f"{_merge_folder(facts_path)}/progress")


def _unfinished(spark: SparkSession, facts_path: str) -> list[str]:
    """Merges that staged their partitions but did not note that the fact table has them: one at most."""
    path = f"{_merge_folder(facts_path)}/progress"
    if not _table_exists(spark, path):
        return []
    marks = spark.read.schema(MARK).parquet(path).groupBy("merge").agg(F.collect_set("state").alias("states"))
    return [r.merge for r in marks.where(F.array_contains("states", "staged") & ~F.array_contains("states", "copied")).collect()]


def _copy(spark: SparkSession, facts_path: str, merge: str) -> None:
    """Replace the years of the fact table that a merge has staged, or all of it if the merge staged all."""
    mode = "static" if merge.startswith(WHOLE) else "dynamic"
    write_facts(read_facts(spark, f"{_merge_folder(facts_path)}/staged/{merge}"), facts_path, mode)
    _mark(spark, facts_path, merge, "copied")


def finish_merges(spark: SparkSession, facts_path: str) -> None:
    """Complete a merge that stopped while it replaced partitions of the fact table."""
    for merge in _unfinished(spark, facts_path):
        _copy(spark, facts_path, merge)


def withdrawn_reports(spark: SparkSession, facts_path: str) -> DataFrame:
    """The ids of all reports withdrawn from the fact table.

    Without any, the table is known to be empty when a query is planned, so that joins with it cost nothing.
    """
    path, schema = f"{_merge_folder(facts_path)}/withdrawn", flat_schema("report_id bigint")
    if _table_exists(spark, path):
        return spark.read.schema(schema).parquet(path).distinct()
    return spark.createDataFrame([], schema).where(F.lit(False))


def stage_merge(spark: SparkSession, incoming: DataFrame, facts_path: str, staging: str) -> bool:
    """Write the touched years, merged with the batch's valid reports, to the staging table.

    Returns whether the batch has any valid report; without one there is nothing to stage.
    """
    columns = [*GRAIN, "received_at", "report_id", "cases", "is_anomaly"]
    # A few years at most; as literals they keep the scan to those partitions.
    years = [r.year for r in incoming.select(F.year("month").alias("year")).distinct().collect()]
    if not years:
        return False
    reports = incoming.select(*columns)
    if _table_exists(spark, facts_path):
        reports = read_facts(spark, facts_path).where(F.col("year").isin(years)).select(*columns).unionByName(reports)
    write_facts(latest_per_grain(reports), staging)
    return True


def merge_reports(spark: SparkSession, batch: DataFrame, facts_path: str, quarantine_path: str,
                  batch_id: int) -> None:
    """Merge one batch of raw reports into the fact table and record its rejected reports.

    Copies of withdrawn reports (``plans.withdraw``) are left out.
    ``batch_id`` names the batch in the quarantine table, where a repeated batch replaces its own rows.
    """
    finish_merges(spark, facts_path)
    merge = uuid.uuid4().hex
    incoming = valid_reports(batch).join(withdrawn_reports(spark, facts_path), "report_id", "left_anti")
    if stage_merge(spark, incoming, facts_path, f"{_merge_folder(facts_path)}/staged/{merge}"):
        _mark(spark, facts_path, merge, "staged")
        _copy(spark, facts_path, merge)
    rejected = quarantine_case_reports(batch).withColumn("batch_id", F.lit(int(batch_id)))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(quarantine_path))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Every rejected report once, whichever batches it arrived in."""
    return spark.read.parquet(path).drop("batch_id").dropDuplicates(["report_id"])
