"""Outbreaks: runs of months with far more cases than the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.operators.conform import facts_cte
from casewatch.session import shared_dir

SERIES = ("district", "disease")


def outbreak_episodes(facts: DataFrame, factor: int = 2) -> DataFrame:
    """Runs of months in which a district's cases of a disease reach ``factor`` times their norm.

    The norm of a month is the mean monthly total of the previous calendar year, over the
    months with facts; it is compared in whole numbers. A month without facts, without a norm or below
    it ends an episode. ``peak_ratio`` is null where the norm is 0, and ``ongoing`` marks episodes
    that last to the latest month of all facts.
    """
    shared_dir(facts.sparkSession)
    # A row for each district, disease and month, however many facilities report.
    monthly = facts.groupBy(*SERIES, "month").agg(F.sum("cases").alias("cases")).checkpoint()
    norms = monthly.groupBy(*SERIES, (F.year("month") + 1).alias("year")).agg(
        F.sum("cases").alias("norm_sum"), F.count("*").alias("norm_months"))
    above = F.col("cases").cast("decimal(38,0)") * F.col("norm_months") >= F.lit(factor) * F.col("norm_sum").cast("decimal(38,0)")
    outbreak = monthly.withColumn("year", F.year("month")).join(norms, [*SERIES, "year"]).where(above & (F.col("cases") > 0))
    # Months that follow each other keep the same distance to their place among the outbreak months.
    place = F.row_number().over(Window.partitionBy(*SERIES).orderBy("month"))
    peak = F.max_by(F.struct("month", "cases", "norm_sum", "norm_months"), F.struct("cases", -F.unix_date("month")))
    episodes = outbreak.withColumn("episode", 12 * F.year("month") + F.month("month") - place).groupBy(*SERIES, "episode").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").cast("int").alias("n_months"),
        F.sum("cases").alias("cases"), peak.alias("peak"))
    norm = F.col("peak.norm_sum") / F.col("peak.norm_months")
    return episodes.select(
        *SERIES, "first_month", "last_month", "n_months", "cases", F.col("peak.month").alias("peak_month"),
        F.col("peak.cases").alias("peak_cases"), F.when(norm != 0, F.col("peak.cases") / norm).alias("peak_ratio"),
        (F.col("last_month") == monthly.agg(F.max("month")).scalar()).alias("ongoing"))


OUTBREAK_EPISODES_SQL = facts_cte("""
, m AS (SELECT district, disease, month, CAST(sum(cases) AS BIGINT) AS cases FROM facts GROUP BY ALL),
n AS (
  SELECT a.*, (SELECT sum(b.cases) FROM m b WHERE b.district = a.district AND b.disease = a.disease AND year(b.month) = year(a.month) - 1) AS s,
         (SELECT count(*) FROM m b WHERE b.district = a.district AND b.disease = a.disease AND year(b.month) = year(a.month) - 1) AS c
  FROM m a),
o AS (SELECT *, c > 0 AND cases > 0 AND cases * c >= 2 * s AS hot FROM n),
starts AS (
  SELECT *, CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS begins
  FROM o WHERE hot WINDOW w AS (PARTITION BY district, disease ORDER BY month)),
e AS (SELECT *, sum(begins) OVER (PARTITION BY district, disease ORDER BY month) AS episode FROM starts),
p AS (SELECT *, row_number() OVER (PARTITION BY district, disease, episode ORDER BY cases DESC, month) AS r FROM e)
SELECT district, disease, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS n_months,
       CAST(sum(cases) AS BIGINT) AS cases, max(month) FILTER (r = 1) AS peak_month, max(cases) FILTER (r = 1) AS peak_cases,
       max(CASE WHEN s > 0 THEN cases / (s / c) END) FILTER (r = 1) AS peak_ratio,
       max(month) = (SELECT max(month) FROM m) AS ongoing
FROM p GROUP BY district, disease, episode""".replace("\n, m AS", ", m AS", 1))
