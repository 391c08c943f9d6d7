"""Cleaning the raw report feed into the fact table, and the reports it rejects.

The raw feed has one row per report. The same report can arrive twice, keys
arrive with outer white space and mixed case, and a grain (district, disease,
facility, month) can be reported again later with a corrected count. The fact
table keeps one current row per grain: the valid report received last.

"Latest per grain" is an aggregate (``max`` over a struct that starts with the
ordering fields) over reports dealt by facility series. Nearly every report is
the only one of its grain, so combining reports before they are dealt would
sort and spill them all to save next to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.keys import duckdb_normalize, normalize_key, strip_ws

GRAIN = ("district", "disease", "facility", "month")
SERIES_KEYS = ("district", "disease", "facility")
FACT_COLUMNS = (
    "district", "disease", "facility", "month", "year", "period",
    "cases", "is_anomaly", "report_id", "received_at",
)
RAW_COLUMNS = (
    "report_id", "district", "disease", "facility", "month", "year", "period",
    "cases", "is_anomaly", "received_at",
)
# Validation rules in the order they are checked; a report is rejected for the first it breaks.
RULES = ("null_key", "null_month", "null_cases", "negative_cases")


def rejection_reason(district: Column, disease: Column, facility: Column,
                     month: Column, cases: Column) -> Column:
    """The first rule a report breaks, or null when it is valid. Keys must be normalized."""
    return (
        F.when(district.isNull() | disease.isNull() | facility.isNull(), F.lit("null_key"))
        .when(month.isNull(), F.lit("null_month"))
        .when(cases.isNull(), F.lit("null_cases"))
        .when(cases < 0, F.lit("negative_cases"))
    )


def normalized_reports(raw: DataFrame) -> DataFrame:
    """Raw reports with normalized keys, month moved to its first day and a ``reason`` column."""
    df = raw.select(
        "report_id",
        normalize_key("district").alias("district"),
        normalize_key("disease").alias("disease"),
        normalize_key("facility").alias("facility"),
        F.trunc("month", "month").alias("month"),
        F.col("cases").cast("bigint").alias("cases"),
        F.col("is_anomaly").cast("boolean").alias("is_anomaly"),
        "received_at",
    )
    return df.withColumn(
        "reason",
        rejection_reason(F.col("district"), F.col("disease"), F.col("facility"),
                         F.col("month"), F.col("cases")),
    )


def valid_reports(raw: DataFrame) -> DataFrame:
    """Normalized reports that pass every validation rule."""
    return normalized_reports(raw).where(F.col("reason").isNull()).drop("reason")


def _by_grain(reports: DataFrame):
    """Group by the grain, with all months of a facility series in one task and beside each other.

    Later steps over series then need no shuffle of their own, and files written
    from the result repeat names row after row, which makes them small. The
    groups are led by a 64-bit hash of the series. It changes no group, but the
    sort-based aggregation then mostly compares one long instead of four keys.
    """
    return reports.repartition(*SERIES_KEYS).groupBy(F.xxhash64(*SERIES_KEYS).alias("series_hash"), *GRAIN)


def _fact_rows(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        *GRAIN,
        F.year("month").alias("year"),
        F.date_format("month", "yyyy-MM").alias("period"),
        F.col("latest.cases").alias("cases"),
        F.col("latest.is_anomaly").alias("is_anomaly"),
        F.col("latest.report_id").alias("report_id"),
        F.col("latest.received_at").alias("received_at"),
    )


def latest_per_grain(reports: DataFrame) -> DataFrame:
    """One row per grain: the report with the latest ``received_at``, ties to the larger id.

    Works on any mix of valid normalized reports and stored fact rows, which is
    what makes merging new reports into a stored table idempotent.
    """
    latest = F.max(F.struct("received_at", "report_id", "cases", "is_anomaly")).alias("latest")
    return _fact_rows(_by_grain(reports).agg(latest))


def conform_cases(raw: DataFrame) -> DataFrame:
    """The clean fact table: one current, valid row per district, disease, facility and month.

    Keys are trimmed of Unicode white space and upper-cased, months moved to
    their first day, year and period derived from the month, invalid reports
    dropped, and among the rest the latest received report of each grain kept.

    Validity leads the ordering struct instead of filtering the reports
    first: a filter would be pushed below the normalization and evaluate it
    twice, while here each key is normalized once per report. A grain whose
    reports are all invalid (null keys form their own groups) has a false
    maximum and is dropped after the aggregate. Only what the raw columns
    tell at once is dropped before.
    """
    complete = raw.dropna(subset=[*GRAIN, "cases"]).where(F.col("cases") >= 0)
    reports = normalized_reports(complete).withColumn("valid", F.col("reason").isNull()).drop("reason")
    latest = F.max(F.struct("valid", "received_at", "report_id", "cases", "is_anomaly")).alias("latest")
    grouped = _by_grain(reports).agg(latest).where(F.col("latest.valid"))
    return _fact_rows(grouped)


def quarantine_case_reports(raw: DataFrame) -> DataFrame:
    """Every distinct rejected report with the first rule it breaks and its raw values."""
    # a key normalizes to null exactly when it is null or only white space; case plays no part
    keys = {c: F.nullif(strip_ws(c), F.lit("")) for c in ("district", "disease", "facility")}
    reason = rejection_reason(keys["district"], keys["disease"], keys["facility"],
                              F.col("month"), F.col("cases"))
    rejected = raw.select(
        "report_id", reason.alias("reason"), "district", "disease", "facility",
        "month", F.col("cases").cast("bigint").alias("cases"), "received_at",
    ).where(F.col("reason").isNotNull())
    # Copies of a report are equal in every column, so any one of them stands for all.
    return rejected.dropDuplicates(["report_id"])


def _duckdb_facts_sql() -> str:
    n = duckdb_normalize
    return f"""
    WITH normalized AS (
      SELECT report_id, {n('district')} AS district, {n('disease')} AS disease,
             {n('facility')} AS facility, CAST(date_trunc('month', month) AS DATE) AS month,
             cases, is_anomaly, received_at
      FROM case_counts),
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY district, disease, facility, month
                                   ORDER BY received_at DESC, report_id DESC) AS rn
      FROM normalized
      WHERE district IS NOT NULL AND disease IS NOT NULL AND facility IS NOT NULL
        AND month IS NOT NULL AND cases IS NOT NULL AND cases >= 0)
    SELECT district, disease, facility, month, CAST(year(month) AS INTEGER) AS year,
           strftime(month, '%Y-%m') AS period, cases, is_anomaly, report_id, received_at
    FROM ranked WHERE rn = 1"""


# DuckDB form of the fact table, used as a test oracle and as the base of other oracles.
CLEAN_FACTS_SQL = _duckdb_facts_sql()


def facts_cte(body: str) -> str:
    """Prefix a DuckDB query with ``facts`` bound to the clean fact table."""
    return f"WITH facts AS ({CLEAN_FACTS_SQL})\n{body}"


def _duckdb_quarantine_sql() -> str:
    n = duckdb_normalize
    return f"""
    WITH r AS (
      SELECT report_id, district, disease, facility, month, cases, received_at,
             CASE WHEN {n('district')} IS NULL OR {n('disease')} IS NULL OR {n('facility')} IS NULL
                    THEN 'null_key'
                  WHEN month IS NULL THEN 'null_month'
                  WHEN cases IS NULL THEN 'null_cases'
                  WHEN cases < 0 THEN 'negative_cases' END AS reason
      FROM case_counts)
    SELECT DISTINCT report_id, reason, district, disease, facility, month, cases, received_at
    FROM r WHERE reason IS NOT NULL"""


# DuckDB form of the quarantine listing.
REJECTED_REPORTS_SQL = _duckdb_quarantine_sql()
