"""Anomaly flags: Tukey fences per facility series.

A series is one district, disease and facility; it holds at most one fact
per month, so a window over the series is a calendar of months however
large the fact table grows. Quartiles are exact, interpolated at position
p(n - 1) of the sorted values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.operators.conform import SERIES_KEYS, facts_cte


def _with_fences(facts: DataFrame, k: float, keys: tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    # a 64-bit hash of the series leads the window key: the same partitions, a cheaper sort
    w = Window.partitionBy(F.xxhash64(*keys), *keys)
    quartiles = F.percentile(F.col("cases").cast("double"), F.array(F.lit(0.25), F.lit(0.75))).over(w)
    df = facts.select(*keys, "month", "cases", *extra, quartiles.alias("q"))
    iqr = F.col("q")[1] - F.col("q")[0]
    lower = F.col("q")[0] - F.lit(k) * iqr
    upper = F.col("q")[1] + F.lit(k) * iqr
    return df.select(*keys, "month", "cases", *extra, lower.alias("lower_fence"),
                     upper.alias("upper_fence")).select(
        "*", (F.col("cases") > F.col("upper_fence")).alias("is_spike"),
        (F.col("cases") < F.col("lower_fence")).alias("is_drop"))


def flag_anomalies(facts: DataFrame, k: float = 1.5, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Every fact with its series' fences and whether it is a spike (above) or a drop (below)."""
    return _with_fences(facts, k, keys)


def anomaly_flag_agreement(facts: DataFrame, k: float = 1.5) -> DataFrame:
    """Per district: how the reporting system's anomaly flag compares with Tukey fences.

    The source's rule is unknown, so this measures it against a transparent
    one: facts flagged by both, by the source only, by the fences only, and
    the share of facts where the two agree. A null source flag counts as
    not flagged.
    """
    flagged = _with_fences(facts, k, SERIES_KEYS, ("is_anomaly",))
    source = F.coalesce(F.col("is_anomaly"), F.lit(False))
    tukey = F.col("is_spike") | F.col("is_drop")
    agg = flagged.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_if(source & tukey).alias("n_both"),
        F.count_if(source & ~tukey).alias("n_source_only"),
        F.count_if(~source & tukey).alias("n_tukey_only"),
        F.count_if(source == tukey).alias("n_agree"))
    return agg.select("district", "n_facts", "n_both", "n_source_only", "n_tukey_only",
                      (F.col("n_agree") / F.col("n_facts")).alias("agreement"))


def facility_outliers(facts: DataFrame, k: float = 3.0, accuracy: int = 10000) -> DataFrame:
    """Facts whose count sits far above the other facilities of the same district, disease and month.

    The fence is Q3 + k(Q3 - Q1) of that group's facility counts, a common
    sign of a reporting error (a misplaced digit, a cumulative count). A
    group's facilities grow with the data and one district holds many of
    them, so the quartiles come from ``percentile_approx`` sketches merged
    map-side (rank error at most 1/``accuracy`` of the group) instead of a
    window that would place a whole group in one task; the small per-group
    table then joins back on the group key.
    """
    group = ("district", "disease", "month")
    q = F.percentile_approx("cases", [0.25, 0.75], accuracy)
    fences = facts.groupBy(*group).agg(q.alias("q"), F.count(F.lit(1)).alias("n_facilities")).select(
        *group, "n_facilities", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    upper = F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    return facts.join(fences, list(group)).where(F.col("cases") > upper).select(
        "district", "disease", "facility", "month", "cases", "n_facilities", "q1", "q3",
        upper.cast("double").alias("upper_fence"))


# DuckDB oracle: DuckDB's quantile_cont interpolates at p(n - 1) as well.
FLAG_ANOMALIES_SQL = facts_cte("""
, q AS (
  SELECT district, disease, facility,
         quantile_cont(cases, 0.25) AS q1, quantile_cont(cases, 0.75) AS q3
  FROM facts GROUP BY district, disease, facility)
SELECT f.district, f.disease, f.facility, f.month, f.cases,
       q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       f.cases > q.q3 + 1.5 * (q.q3 - q.q1) AS is_spike, f.cases < q.q1 - 1.5 * (q.q3 - q.q1) AS is_drop
FROM facts f JOIN q USING (district, disease, facility)""".replace("\n, q AS", ", q AS", 1))

ANOMALY_FLAG_AGREEMENT_SQL = facts_cte("""
, q AS (
  SELECT district, disease, facility,
         quantile_cont(cases, 0.25) AS q1, quantile_cont(cases, 0.75) AS q3
  FROM facts GROUP BY district, disease, facility),
f AS (
  SELECT f.district, coalesce(f.is_anomaly, false) AS src,
         f.cases > q.q3 + 1.5 * (q.q3 - q.q1) OR f.cases < q.q1 - 1.5 * (q.q3 - q.q1) AS tk
  FROM facts f JOIN q USING (district, disease, facility))
SELECT district, count(*) AS n_facts, count(*) FILTER (WHERE src AND tk) AS n_both,
       count(*) FILTER (WHERE src AND NOT tk) AS n_source_only,
       count(*) FILTER (WHERE NOT src AND tk) AS n_tukey_only,
       (count(*) FILTER (WHERE src = tk))::DOUBLE / count(*) AS agreement
FROM f GROUP BY district""".replace("\n, q AS", ", q AS", 1))
