"""How reported counts changed over time: every version of a count, and what late reports will still add.

A count stays valid until a later report of the same grain arrives. Keeping each version with
its period of validity lets any past state of the facts be restored, and adding up the changes by
the age of a month when they arrived gives the pattern of late reporting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.keys import duckdb_normalize
from casewatch.operators.conform import GRAIN, valid_reports
from casewatch.session import shared_dir

#: Growth is learned for these ages of a month, in months; older months are taken as complete.
FIRST_AGE, LAST_AGE = 2, 12


def case_revision_history(raw: DataFrame) -> DataFrame:
    """Every version of each reported count, from the time it was received until the next one arrived.

    The valid reports of a district, disease, facility and month are its versions, by time of
    arrival; copies of a report count once. ``change`` is the difference to the version before,
    ``valid_to`` is null for the current version. Copies of a report lie in one grain,
    so one shuffle by grain serves both removing them and numbering versions.
    """
    grain = Window.partitionBy(*GRAIN).orderBy("received_at", "report_id")
    reports = valid_reports(raw).select(*GRAIN, "report_id", "cases", "received_at").repartition(*GRAIN)
    return reports.dropDuplicates([*GRAIN, "report_id"]).select(
        *GRAIN, F.row_number().over(grain).alias("version"), "report_id", "cases",
        (F.col("cases") - F.lag("cases").over(grain)).alias("change"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(grain).alias("valid_to"))


def facts_at(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The counts that were current at a point in time."""
    moment = F.lit(when)
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def _month_number(c: Column | str) -> Column:
    return 12 * F.year(c) + F.month(c)


def reporting_triangle(raw: DataFrame) -> DataFrame:
    """By disease and month, how much the total changed at each age of the month.

    ``age`` counts months from the reported month to the first month that began after the report
    arrived. The sum of ``change`` up to an age is the total as known when the month had that age.
    """
    born = _month_number("valid_from") + 1 - _month_number("month")
    return case_revision_history(raw).groupBy("disease", "month", born.alias("age")).agg(
        F.sum(F.coalesce("change", "cases")).alias("change"))


def nowcast_monthly_cases(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The final totals to expect for recent months, from the reports received before ``as_of``.

    ``as_of`` is the first day of a month, by default two months after the latest month with
    facts. How much totals grow from one age to the next is learned per disease from all
    months that have reached the next age, and applied up to an age of a year. Older months keep their
    reported total. Months younger than two months are left out.
    """
    shared_dir(raw.sparkSession)
    triangle = reporting_triangle(raw).checkpoint()  # a row for each disease, month and age
    if as_of is None:
        moment = F.add_months(triangle.agg(F.max("month")).scalar(), 2)
    else:
        moment = F.lit(as_of)
    now = _month_number(moment)
    # What arrived at one age also counts at every later one.
    seen = triangle.withColumn("reached", now - _month_number("month")).where("age <= reached")
    ages = F.explode(F.sequence(F.greatest(F.col("age"), F.lit(FIRST_AGE)), F.lit(LAST_AGE + 1))).alias("at")
    sums = seen.where(F.col("age") <= LAST_AGE + 1).select("disease", "change", "reached", ages).groupBy("disease", "at").agg(
        F.coalesce(F.sum(F.when(F.col("at") <= F.col("reached"), F.col("change"))), F.lit(0)).alias("then"),
        F.coalesce(F.sum(F.when(F.col("at") < F.col("reached"), F.col("change"))), F.lit(0)).alias("before"))
    known = sums.groupBy("disease").agg(F.map_from_entries(F.collect_list(F.struct("at", "then"))).alias("then"),
                                        F.map_from_entries(F.collect_list(F.struct("at", "before"))).alias("before"))

    def growth(age: Column) -> Column:
        later, earlier = F.try_element_at("then", age + 1), F.try_element_at("before", age)
        return F.when(earlier != 0, F.coalesce(later, F.lit(0)) / earlier).otherwise(F.lit(1.0))

    totals = seen.where(F.col("reached") >= FIRST_AGE).groupBy("disease", "month", F.col("reached").cast("int").alias("age")).agg(
        F.sum("change").alias("reported"))
    left = F.when(F.col("age") <= LAST_AGE, F.sequence("age", F.lit(LAST_AGE))).otherwise(F.array().cast("array<int>"))
    factor = F.aggregate(left, F.lit(1.0), lambda product, age: product * growth(age))
    return totals.join(known, "disease", "left").select(
        "disease", "month", "age", "reported", (F.col("reported") * factor).alias("estimated"))


_VERSIONS = f"""
WITH reports AS (
  SELECT DISTINCT report_id, {duckdb_normalize('district')} AS district, {duckdb_normalize('disease')} AS disease,
         {duckdb_normalize('facility')} AS facility, CAST(date_trunc('month', month) AS DATE) AS month, cases, received_at
  FROM case_counts WHERE cases >= 0 AND month IS NOT NULL),
versions AS (
  SELECT * FROM reports WHERE district IS NOT NULL AND disease IS NOT NULL AND facility IS NOT NULL)"""

CASE_REVISION_HISTORY_SQL = _VERSIONS + """
SELECT district, disease, facility, month, CAST(row_number() OVER w AS INTEGER) AS version, report_id, cases,
       cases - lag(cases) OVER w AS change, received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY district, disease, facility, month ORDER BY received_at, report_id)"""

# Restores the facts at the start of every month instead of adding up changes.
NOWCAST_MONTHLY_CASES_SQL = _VERSIONS + """,
latest AS (SELECT CAST(max(month) + INTERVAL 2 MONTH AS DATE) AS as_of FROM versions),
ages AS (SELECT CAST(range AS INTEGER) AS age FROM range(1, 80)),
known AS (
  SELECT v.*, a.age, row_number() OVER (PARTITION BY district, disease, facility, month, age
                                        ORDER BY received_at DESC, report_id DESC) AS r
  FROM versions v JOIN ages a ON v.received_at < v.month + to_months(a.age), latest
  WHERE v.month + to_months(a.age) <= as_of),
k AS (SELECT disease, month, age, CAST(sum(cases) AS BIGINT) AS total FROM known WHERE r = 1 GROUP BY ALL),
growth AS (
  SELECT b.disease, b.age - 1 AS age, sum(coalesce(a.total, 0)) AS before, sum(b.total) AS after
  FROM k b LEFT JOIN k a ON a.disease = b.disease AND a.month = b.month AND a.age = b.age - 1 GROUP BY ALL),
current AS (
  SELECT k.* FROM k, latest WHERE k.month + to_months(k.age) = as_of AND k.age >= 2)
SELECT c.disease, c.month, c.age, c.total AS reported,
       c.total * coalesce((SELECT product(CASE WHEN before <> 0 THEN after / before ELSE 1 END) FROM growth g
                           WHERE g.disease = c.disease AND g.age BETWEEN c.age AND 12), 1) AS estimated
FROM current c"""
