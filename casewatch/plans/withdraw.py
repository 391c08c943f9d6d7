"""Taking back reports that were sent in error.

A withdrawn report is removed with all its copies. Where the fact table holds it, the count falls back to
the latest report left for that district, disease, facility and month, or disappears. Withdrawn ids
are kept beside the fact table, so a copy that arrives later is left out by the next merge. The
table is changed like by a merge: staged first, then copied, so a stopped run is finished by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.operators.conform import FACT_COLUMNS, GRAIN, latest_per_grain, valid_reports
from casewatch.plans import upsert
from casewatch.plans.ingest import read_facts, write_facts
from casewatch.session import shared_dir


def withdraw_reports(spark: SparkSession, reports: DataFrame, ids: DataFrame, facts_path: str) -> DataFrame:
    """Withdraw the reports whose ``report_id`` is in ``ids``; returns the counts that changed.

    ``reports`` holds all raw reports received so far, to fall back on. One row per count whose report was
    withdrawn: its grain, the old report and cases, and the new ones, null where none is left. Ids that are
    unknown, repeated or belong to replaced reports change nothing now, but copies of them stay out too.
    """
    shared_dir(spark)
    upsert.finish_merges(spark, facts_path)
    ids.select(F.col("report_id").cast("long").alias("report_id")).distinct().write.mode("append").parquet(
        f"{upsert._merge_folder(facts_path)}/withdrawn")
    withdrawn, facts = upsert.withdrawn_reports(spark, facts_path), read_facts(spark, facts_path)
    old = facts.join(withdrawn, "report_id", "left_semi").select(*GRAIN, F.col("report_id").alias("old_report_id"), F.col("cases").alias("old_cases"))
    # Few reports share a count with a withdrawn one, so that join comes first.
    left = valid_reports(reports).join(old.select(*GRAIN), [*GRAIN], "left_semi").join(withdrawn, "report_id", "left_anti")
    changes = old.join(latest_per_grain(left), [*GRAIN], "left").checkpoint()  # before the table they come from changes
    # A few years at most; as literals they keep the scan to those partitions.
    lost = {r.year: r.lost for r in changes.groupBy(F.year("month").alias("year")).agg(F.count_if(F.isnull("report_id")).alias("lost")).collect()}
    if years := list(lost):
        others = facts.join(changes.select(*GRAIN), [*GRAIN], "left_anti")
        remaining = others.unionByName(changes.where("report_id is not null").select(*FACT_COLUMNS))
        touched = remaining.where(F.col("year").isin(years))
        # Replacing years cannot remove one that has no facts any more, so then the whole table is replaced.
        whole = any(r["count"] == lost[r.year] for r in facts.where(F.col("year").isin(years)).groupBy("year").count().collect())
        merge = f"{upsert.WHOLE if whole else ''}{uuid.uuid4().hex}"
        write_facts(remaining if whole else touched, f"{upsert._merge_folder(facts_path)}/staged/{merge}")
        upsert._mark(spark, facts_path, merge, "staged")
        upsert._copy(spark, facts_path, merge)
    return changes.select(*GRAIN, "old_report_id", "old_cases", F.col("report_id").alias("new_report_id"), F.col("cases").alias("new_cases"))
