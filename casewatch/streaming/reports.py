"""Streaming ingest of the report feed.

The feed is read as a file stream with a declared schema. Each micro-batch
is merged into the stored fact table with the idempotent latest-per-grain
rule (``casewatch.plans.upsert``), so a batch replayed after a failure
changes nothing, and no report is dropped for arriving late: a correction
for a month a year back simply replaces that month's row. Progress lives in
the checkpoint folder; a restarted query resumes from the first batch not
committed.

Derived tables are refreshed per micro-batch for the keys the batch touched:
monthly totals for the touched months, and anomaly flags for the touched
facility series (grouped in hash buckets, which are the partitions of the
flag table). Both are recomputed from the fact table, never accumulated, so
they are restart-safe too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewatch.functions.schemas import flat_schema
from casewatch.operators.anomalies import flag_anomalies
from casewatch.operators.conform import SERIES_KEYS, valid_reports
from casewatch.plans.ingest import read_facts
from casewatch.plans.upsert import merge_reports

REPORT_SCHEMA = flat_schema(
    "report_id bigint, district string, disease string, facility string, month date, year int, "
    "period string, cases bigint, is_anomaly boolean, received_at timestamp")
# Facility series are spread over this many buckets in the flag table.
FLAG_BUCKETS = 64


def read_report_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """The report feed as a stream of Parquet files with the declared raw schema."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_case_reports(spark: SparkSession, source_dir: str, facts_path: str, quarantine_path: str,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the fact table current from the report feed; returns the running query."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_reports(batch.sparkSession, batch, facts_path, quarantine_path, batch_id)

    return _start(read_report_stream(spark, source_dir, max_files_per_trigger), handle, checkpoint,
                  available_now)


def refresh_monthly_trend(spark: SparkSession, batch: DataFrame, facts_path: str, trend_path: str) -> None:
    """Recompute per-disease monthly totals of the months a batch touched, from the fact table."""
    months = valid_reports(batch).select("month").distinct()
    # A few years at most; as literals they keep the scan to those partitions.
    years = [r.year for r in months.select(F.year("month").alias("year")).distinct().collect()]
    facts = read_facts(spark, facts_path).where(F.col("year").isin(years)).join(months, "month", "left_semi")
    totals = facts.groupBy("disease", "month").agg(F.sum("cases").alias("cases"))
    (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(trend_path))


def stream_monthly_trend(spark: SparkSession, source_dir: str, facts_path: str, quarantine_path: str,
                         trend_path: str, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-disease monthly case totals current as reports, corrections and late rows arrive."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        merge_reports(session, batch, facts_path, quarantine_path, batch_id)
        refresh_monthly_trend(session, batch, facts_path, trend_path)
        batch.unpersist()

    return _start(read_report_stream(spark, source_dir, max_files_per_trigger), handle, checkpoint,
                  available_now)


def read_monthly_trend(spark: SparkSession, trend_path: str) -> DataFrame:
    return spark.read.parquet(trend_path).select("disease", "month", "cases")


def _bucket(*cols) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(FLAG_BUCKETS)).cast("int")


def refresh_anomaly_flags(spark: SparkSession, batch: DataFrame, facts_path: str, flags_path: str,
                          k: float = 1.5) -> None:
    """Recompute the flags of every series in the buckets a batch touched, from the fact table."""
    touched = valid_reports(batch).select(_bucket(*SERIES_KEYS).alias("bucket")).distinct()
    facts = read_facts(spark, facts_path).withColumn("bucket", _bucket(*SERIES_KEYS)).join(
        touched, "bucket", "left_semi")
    flags = flag_anomalies(facts, k).withColumn("bucket", _bucket(*SERIES_KEYS))
    (flags.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(flags_path))


def stream_anomaly_flags(spark: SparkSession, source_dir: str, facts_path: str, quarantine_path: str,
                         flags_path: str, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain Tukey spike and drop flags of every facility series as reports stream in."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        merge_reports(session, batch, facts_path, quarantine_path, batch_id)
        refresh_anomaly_flags(session, batch, facts_path, flags_path)
        batch.unpersist()

    return _start(read_report_stream(spark, source_dir, max_files_per_trigger), handle, checkpoint,
                  available_now)


def read_anomaly_flags(spark: SparkSession, flags_path: str) -> DataFrame:
    return spark.read.parquet(flags_path).select(
        "district", "disease", "facility", "month", "cases", "lower_fence", "upper_fence",
        "is_spike", "is_drop")
