"""Exploration of the clean facts: selection, headline numbers, trends and rankings.

Every operator takes the fact table (or a selection of it from
``filter_cases``) and returns a small aggregate. Sums of an empty selection
are 0, never null; grouped results of an empty selection have no rows.
Ties in rankings are broken by name, ascending by code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.keys import duckdb_normalize, normalize_key
from casewatch.operators.conform import facts_cte


def filter_cases(facts: DataFrame, district: str | None = None, disease: str | None = None,
                 year: int | None = None) -> DataFrame:
    """Facts matching every given choice; an omitted choice keeps all values.

    Names are normalized like the keys, so case and outer white space in a
    choice do not matter. On a fact table stored partitioned by year the year
    choice prunes whole partitions.
    """
    df = facts
    if district is not None:
        df = df.where(F.col("district") == normalize_key(F.lit(district)))
    if disease is not None:
        df = df.where(F.col("disease") == normalize_key(F.lit(disease)))
    if year is not None:
        df = df.where(F.col("year") == F.lit(int(year)))
    return df


def case_listing(selection: DataFrame) -> DataFrame:
    """Display listing of a selection, latest period first, then by name."""
    return selection.select(
        "district", "disease", "facility", "period", "cases", "is_anomaly"
    ).orderBy(F.desc("period"), "district", "disease", "facility")


def overview_kpis(facts: DataFrame) -> DataFrame:
    """One row: total cases, exact distinct districts, diseases and facility names, year span."""
    return facts.agg(
        F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("total_cases"),
        F.count_distinct("district").alias("n_districts"),
        F.count_distinct("disease").alias("n_diseases"),
        F.count_distinct("facility").alias("n_facilities"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def approx_overview_kpis(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``overview_kpis`` with HyperLogLog++ distinct counts (relative error ``rsd``).

    Exact distinct counts shuffle every distinct name; the sketches merge
    map-side into a few kilobytes per task, which is what a fact table of
    billions of rows needs.
    """
    return facts.agg(
        F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("total_cases"),
        F.approx_count_distinct("district", rsd).alias("n_districts"),
        F.approx_count_distinct("disease", rsd).alias("n_diseases"),
        F.approx_count_distinct("facility", rsd).alias("n_facilities"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def monthly_trend(selection: DataFrame) -> DataFrame:
    """Total cases per month with facts, ascending by month."""
    return (selection.groupBy("month").agg(F.sum("cases").alias("cases"))
            .orderBy("month"))


def _change_columns(last: Column, prev: Column) -> list[Column]:
    change = F.try_divide((last - prev).cast("double") * F.lit(100.0), prev.cast("double"))
    return [change.alias("change_pct"), F.when(change.isNotNull(), change <= 0).alias("favourable")]


def month_over_month_by(series: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Latest observed month against the previous observed month, per key.

    The previous month is the latest earlier month present, even across a
    gap. The change is null with a single month or a previous count of 0; a
    change of 0 or less is favourable. ``series`` has one row per key and
    month (a monthly total), so each window partition holds one calendar of
    months, never raw facts.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc("month"))
    latest_two = series.withColumn("recency", F.row_number().over(order)).where("recency <= 2")
    picked = latest_two.groupBy(*keys).agg(
        F.max(F.when(F.col("recency") == 1, F.col("month"))).alias("last_month"),
        F.max(F.when(F.col("recency") == 1, F.col("cases"))).alias("last_cases"),
        F.max(F.when(F.col("recency") == 2, F.col("month"))).alias("prev_month"),
        F.max(F.when(F.col("recency") == 2, F.col("cases"))).alias("prev_cases"),
    )
    return picked.select(*keys, "last_month", "last_cases", "prev_month", "prev_cases",
                         *_change_columns(F.col("last_cases"), F.col("prev_cases")))


def month_over_month(trend: DataFrame) -> DataFrame:
    """One row comparing the latest month of a monthly trend with the month before it."""
    return month_over_month_by(trend, ())


def month_over_month_by_disease(series: DataFrame) -> DataFrame:
    """Latest-versus-previous month change for every disease's monthly series at once."""
    return month_over_month_by(series, ("disease",))


def dimension_values(facts: DataFrame) -> DataFrame:
    """The filter choices: districts and diseases ascending, years descending, numbered from 1.

    Each fact row offers its three values at once (one explode), so the
    facts are read once; the distinct values are few.
    """
    offers = F.array(
        F.struct(F.lit("district").alias("dimension"), F.col("district").alias("value"),
                 F.lit(None).cast("int").alias("year_key")),
        F.struct(F.lit("disease").alias("dimension"), F.col("disease").alias("value"),
                 F.lit(None).cast("int").alias("year_key")),
        F.struct(F.lit("year").alias("dimension"), F.col("year").cast("string").alias("value"),
                 F.col("year").alias("year_key")))
    values = facts.select(F.inline(offers)).where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("dimension").orderBy(F.desc("year_key"), "value")
    return values.select("dimension", "value", F.row_number().over(order).alias("position"))


def selection_summary(selection: DataFrame) -> DataFrame:
    """One row: sum of cases, number of fact rows and mean cases per row; zeros when empty."""
    agg = selection.agg(F.sum("cases").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("total_cases"),
        F.col("n").alias("n_rows"),
        F.coalesce(F.try_divide(F.col("s").cast("double"), F.col("n").cast("double")),
                   F.lit(0.0)).alias("mean_cases_per_row"),
    )


def anomaly_count(selection: DataFrame) -> DataFrame:
    """One row: facts flagged anomalous by the source (null counts as not), and the alert."""
    n = F.count_if(F.col("is_anomaly") == F.lit(True))
    return selection.agg(n.alias("n_anomalies")).select(
        "n_anomalies", (F.col("n_anomalies") > 0).alias("alert"))


def district_totals(selection: DataFrame) -> DataFrame:
    """Cases per district, largest first, ties by name."""
    return (selection.groupBy("district").agg(F.sum("cases").alias("cases"))
            .orderBy(F.desc("cases"), "district"))


def disease_totals(facts: DataFrame) -> DataFrame:
    """Cases per disease."""
    return facts.groupBy("disease").agg(F.sum("cases").alias("total_cases"))


def disease_distribution(selection: DataFrame, k: int = 10) -> DataFrame:
    """The k diseases with most cases, returned smallest first (the reverse of the ranking)."""
    top = (disease_totals(selection).orderBy(F.desc("total_cases"), "disease").limit(k))
    return top.select("disease", F.col("total_cases").alias("cases")).orderBy(
        "cases", F.desc("disease"))


def disease_ranking(facts: DataFrame, k: int | None = None) -> DataFrame:
    """Diseases ranked by total cases (ties by name), optionally only the first k.

    The ranking runs over one row per disease, a short list however large the
    fact table grows.
    """
    totals = disease_totals(facts)
    if k is not None:
        totals = totals.orderBy(F.desc("total_cases"), "disease").limit(k)
    order = Window.orderBy(F.desc("total_cases"), "disease")
    return totals.select(F.row_number().over(order).alias("rank"), "disease", "total_cases")


def dominant_diseases(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k diseases with most cases overall, ranked 1..k; rank 1 is the dominant disease."""
    return disease_ranking(facts, k)


def dominant_diseases_by_district(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k diseases with most cases within each district, ranked without shared ranks."""
    sums = facts.groupBy("district", "disease").agg(F.sum("cases").alias("cases"))
    order = Window.partitionBy("district").orderBy(F.desc("cases"), "disease")
    ranked = sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("district", "rank", "disease", "cases")


def ranked(df: DataFrame, by: str, tie_break: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Number rows from 1 within each key by ``by`` descending, ties by ``tie_break`` ascending.

    Ranks are never shared. Use it on aggregated rows (one per district,
    disease or year), so each window partition stays a short list.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc(by), tie_break)
    return df.withColumn("rank", F.row_number().over(order))


def ranked_districts(facts: DataFrame) -> DataFrame:
    """Districts numbered within each year by their case totals, ties by name."""
    sums = facts.groupBy("year", "district").agg(F.sum("cases").alias("cases"))
    return ranked(sums, "cases", "district", ("year",)).select("year", "district", "cases", "rank")


def district_profile(facts: DataFrame) -> DataFrame:
    """Per district: total cases and the count, mean and sample deviation of its monthly totals."""
    monthly = facts.groupBy("district", "month").agg(F.sum("cases").alias("cases"))
    return monthly.groupBy("district").agg(
        F.sum("cases").alias("total_cases"),
        F.count(F.lit(1)).alias("n_months"),
        F.avg("cases").alias("monthly_mean"),
        F.stddev_samp("cases").alias("monthly_std"),
    )


def anomaly_rate_by_district(facts: DataFrame) -> DataFrame:
    """Per district: facts, facts the source flagged anomalous, their share, and the alert."""
    agg = facts.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_anomaly") == F.lit(True)).alias("n_anomalies"),
    )
    return agg.select(
        "district", "n_rows", "n_anomalies",
        (F.col("n_anomalies").cast("double") / F.col("n_rows").cast("double")).alias("anomaly_share"),
        (F.col("n_anomalies") > 0).alias("alert"),
    )


def monthly_series(facts: DataFrame, keys: tuple[str, ...] = ("disease",)) -> DataFrame:
    """Monthly case totals of every series at once (by default one series per disease)."""
    return facts.groupBy(*keys, "month").agg(F.sum("cases").alias("cases"))


def eligible_series(series: DataFrame, keys: tuple[str, ...] = ("disease",),
                    min_points: int = 18) -> DataFrame:
    """Series with at least ``min_points`` observed months; shorter series are left out whole."""
    counted = series.withColumn("n_points", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.where(F.col("n_points") >= min_points).drop("n_points")


def evaluated_cases(facts: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Facts of the diseases that appear in the model scorecards (each fact once)."""
    scored = model_scores.select(normalize_key("disease").alias("disease")).distinct()
    return facts.join(scored, "disease", "left_semi").select(*facts.columns)


def approx_case_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per disease: fact count and approximate median and 90th percentile of monthly cases.

    ``percentile_approx`` keeps a bounded sketch per group and merges it
    map-side, so a disease holding a third of all facts costs no more memory
    than a small one. Rank error is at most ``n_rows / accuracy``.
    """
    q = F.percentile_approx("cases", [0.5, 0.9], accuracy)
    agg = facts.groupBy("disease").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return agg.select("disease", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def executive_summary_by_year(facts: DataFrame) -> DataFrame:
    """Per year: totals, distinct coverage, top district and dominant disease (ties by name).

    One grouping-sets aggregation yields the per-year totals and the
    per-year sums of every district and disease; a per-year aggregate then
    picks the leaders. The facts are read once, and their months are summed
    first, so fewer rows are multiplied by the grouping sets and distinct counts.
    """
    sums = facts.groupBy("year", "district", "disease", "facility").agg(F.sum("cases").alias("cases"))
    sets = sums.groupingSets([["year"], ["year", "district"], ["year", "disease"]], "year", "district", "disease")
    rolled = sets.agg(
        F.grouping("district").alias("no_district"), F.grouping("disease").alias("no_disease"),
        F.sum("cases").alias("cases"),
        F.count_distinct("district").alias("n_districts"),
        F.count_distinct("disease").alias("n_diseases"),
        F.count_distinct("facility").alias("n_facilities"))
    year_row = (F.col("no_district") == 1) & (F.col("no_disease") == 1)
    district_row = (F.col("no_district") == 0)
    disease_row = (F.col("no_disease") == 0)
    top = F.min_by(F.struct("district", "cases"),
                   F.when(district_row, F.struct((-F.col("cases")).alias("c"), "district")))
    dominant = F.min_by(F.struct("disease", "cases"),
                        F.when(disease_row, F.struct((-F.col("cases")).alias("c"), "disease")))
    per_year = rolled.groupBy("year").agg(
        F.max(F.when(year_row, F.col("cases"))).alias("total_cases"),
        F.max(F.when(year_row, F.col("n_districts"))).alias("n_districts"),
        F.max(F.when(year_row, F.col("n_diseases"))).alias("n_diseases"),
        F.max(F.when(year_row, F.col("n_facilities"))).alias("n_facilities"),
        top.alias("top"), dominant.alias("dom"))
    return per_year.select(
        "year", "total_cases", "n_districts", "n_diseases", "n_facilities",
        F.col("top.district").alias("top_district"), F.col("top.cases").alias("top_district_cases"),
        F.col("dom.disease").alias("dominant_disease"), F.col("dom.cases").alias("dominant_disease_cases"))


def reporting_delay_by_month(raw: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Per reported month: valid reports, how many arrived late, and the median delay.

    The delay is the number of days from the month's last day to the
    arrival date. Recent months stay incomplete until late reports arrive,
    so this tells a reader how far back the latest counts can be trusted.
    Copies of a report count once. Delays are whole days within a bounded
    range, so the exact median keeps one counter per distinct delay.
    """
    from casewatch.operators.conform import valid_reports

    reports = valid_reports(raw).select("report_id", "month", "received_at").dropDuplicates(["report_id"])
    delay = F.datediff(F.to_date("received_at"), F.last_day("month"))
    agg = reports.select("month", delay.alias("delay")).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(F.col("delay") > late_after_days).alias("n_late"),
        F.percentile(F.col("delay").cast("double"), F.lit(0.5)).alias("median_delay_days"),
        F.max("delay").alias("max_delay_days"))
    return agg.select("month", "n_reports", "n_late",
                      (F.col("n_late") / F.col("n_reports")).alias("late_share"),
                      "median_delay_days", "max_delay_days")


def month_over_month_by_district_disease(facts: DataFrame) -> DataFrame:
    """Latest-versus-previous month change of every district-and-disease series, for local alerts."""
    keys = ("district", "disease")
    return month_over_month_by(monthly_series(facts, keys), keys)


def seasonal_profile(facts: DataFrame) -> DataFrame:
    """Per disease and calendar month: mean share of the year's cases, over complete years.

    A year counts for a disease when it has facts in all twelve months and a
    positive total. The profile is the seasonality the forecasts model.
    """
    series = monthly_series(facts).select("disease", F.year("month").alias("year"),
                                          F.month("month").alias("calendar_month"), "cases")
    year = Window.partitionBy("disease", "year")
    shares = series.select(
        "*", F.count(F.lit(1)).over(year).alias("n_months"), F.sum("cases").over(year).alias("year_total"))
    complete = shares.where((F.col("n_months") == 12) & (F.col("year_total") > 0))
    return complete.groupBy("disease", "calendar_month").agg(
        F.avg(F.col("cases") / F.col("year_total")).alias("mean_share"),
        F.count(F.lit(1)).alias("n_years"))


def reporting_completeness(facts: DataFrame, lookback_months: int = 12) -> DataFrame:
    """Per district and month: facilities reporting, and how many of the expected ones did.

    A facility is expected in a month when it reported in that district in
    any of the previous ``lookback_months`` months. Each facility-month with
    a report emits itself as reported and the following months as expected
    (a fixed fan-out), so one pass over the facts does the work, growing
    linearly with them. Months after the last reported month are left out.
    A month in which a district's facilities fall silent shows up with few
    expected facilities reporting, which tells a real drop in cases from
    missing reports.
    """
    presence = facts.select("district", "facility", "month").distinct()
    offsets = F.sequence(F.lit(0), F.lit(lookback_months))
    marks = presence.select("district", "facility", F.explode(offsets).alias("k"), "month").select(
        "district", "facility", F.add_months("month", F.col("k")).alias("month"),
        (F.col("k") == 0).alias("reported"), (F.col("k") > 0).alias("expected"))
    per_facility = marks.groupBy("district", "facility", "month").agg(
        F.max("reported").alias("reported"), F.max("expected").alias("expected"))
    per_month = per_facility.groupBy("district", "month").agg(
        F.count_if("reported").alias("n_reporting"),
        F.count_if("expected").alias("n_expected"),
        F.count_if(F.col("reported") & F.col("expected")).alias("n_expected_reported"))
    # one row per district and month: the window runs over that short table
    last_reported = F.max(F.when(F.col("n_reporting") > 0, F.col("month"))).over(Window.partitionBy())
    return per_month.withColumn("last", last_reported).where(F.col("month") <= F.col("last")).select(
        "district", "month", "n_reporting", "n_expected", "n_expected_reported",
        F.try_divide(F.col("n_expected_reported").cast("double"), F.col("n_expected").cast("double"))
        .alias("completeness"))


# DuckDB oracles: each states the operator's result over the clean facts.
SELECTED_FACTS_SQL = facts_cte("SELECT * FROM facts")
CASE_LISTING_SQL = facts_cte(
    "SELECT district, disease, facility, period, cases, is_anomaly FROM facts "
    "ORDER BY period DESC, district, disease, facility")
OVERVIEW_KPIS_SQL = facts_cte("""
SELECT CAST(coalesce(sum(cases), 0) AS BIGINT) AS total_cases,
       count(DISTINCT district) AS n_districts, count(DISTINCT disease) AS n_diseases,
       count(DISTINCT facility) AS n_facilities,
       min(year) AS first_year, max(year) AS last_year FROM facts""")
MONTHLY_TREND_SQL = facts_cte(
    "SELECT month, CAST(sum(cases) AS BIGINT) AS cases FROM facts GROUP BY month ORDER BY month")
MONTH_OVER_MONTH_SQL = facts_cte("""
, trend AS (SELECT month, CAST(sum(cases) AS BIGINT) AS cases FROM facts GROUP BY month),
ranked AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS r FROM trend),
picked AS (
  SELECT max(month) FILTER (WHERE r = 1) AS last_month, max(cases) FILTER (WHERE r = 1) AS last_cases,
         max(month) FILTER (WHERE r = 2) AS prev_month, max(cases) FILTER (WHERE r = 2) AS prev_cases
  FROM ranked)
SELECT *, CASE WHEN prev_cases <> 0 THEN (last_cases - prev_cases) * 100.0 / prev_cases END AS change_pct,
       CASE WHEN prev_cases <> 0 THEN (last_cases - prev_cases) * 100.0 / prev_cases <= 0 END AS favourable
FROM picked""".replace("\n, trend", ", trend", 1))
MONTH_OVER_MONTH_BY_DISEASE_SQL = facts_cte("""
, s AS (SELECT disease, month, CAST(sum(cases) AS BIGINT) AS cases FROM facts GROUP BY disease, month),
ranked AS (SELECT *, row_number() OVER (PARTITION BY disease ORDER BY month DESC) AS r FROM s),
picked AS (
  SELECT disease,
         max(month) FILTER (WHERE r = 1) AS last_month, max(cases) FILTER (WHERE r = 1) AS last_cases,
         max(month) FILTER (WHERE r = 2) AS prev_month, max(cases) FILTER (WHERE r = 2) AS prev_cases
  FROM ranked GROUP BY disease)
SELECT *, CASE WHEN prev_cases <> 0 THEN (last_cases - prev_cases) * 100.0 / prev_cases END AS change_pct,
       CASE WHEN prev_cases <> 0 THEN (last_cases - prev_cases) * 100.0 / prev_cases <= 0 END AS favourable
FROM picked""".replace("\n, s AS", ", s AS", 1))
DIMENSION_VALUES_SQL = facts_cte("""
, v AS (
  SELECT DISTINCT 'district' AS dimension, district AS value, NULL::INTEGER AS y FROM facts
  UNION ALL SELECT DISTINCT 'disease', disease, NULL::INTEGER FROM facts
  UNION ALL SELECT DISTINCT 'year', CAST(year AS VARCHAR), year FROM facts)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY y DESC NULLS LAST, value) AS INTEGER)
         AS position
FROM v WHERE value IS NOT NULL""".replace("\n, v AS", ", v AS", 1))
SELECTION_SUMMARY_SQL = facts_cte("""
SELECT CAST(coalesce(sum(cases), 0) AS BIGINT) AS total_cases, count(*) AS n_rows,
       coalesce(sum(cases) / nullif(count(*), 0), 0.0)::DOUBLE AS mean_cases_per_row FROM facts""")
ANOMALY_COUNT_SQL = facts_cte("""
SELECT CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_anomalies,
       count(*) FILTER (WHERE is_anomaly) > 0 AS alert FROM facts""")
DISTRICT_TOTALS_SQL = facts_cte(
    "SELECT district, CAST(sum(cases) AS BIGINT) AS cases FROM facts GROUP BY district "
    "ORDER BY cases DESC, district")
DISEASE_DISTRIBUTION_SQL = facts_cte("""
SELECT disease, cases FROM (
  SELECT disease, CAST(sum(cases) AS BIGINT) AS cases FROM facts GROUP BY disease
  ORDER BY cases DESC, disease LIMIT 10)
ORDER BY cases, disease DESC""")
DOMINANT_DISEASES_SQL = facts_cte("""
SELECT CAST(row_number() OVER (ORDER BY total_cases DESC, disease) AS INTEGER) AS rank,
       disease, total_cases
FROM (SELECT disease, CAST(sum(cases) AS BIGINT) AS total_cases FROM facts GROUP BY disease)
ORDER BY rank LIMIT 5""")
DOMINANT_DISEASES_BY_DISTRICT_SQL = facts_cte("""
SELECT district, rank, disease, cases FROM (
  SELECT district, disease, cases,
         CAST(row_number() OVER (PARTITION BY district ORDER BY cases DESC, disease) AS INTEGER) AS rank
  FROM (SELECT district, disease, CAST(sum(cases) AS BIGINT) AS cases FROM facts
        GROUP BY district, disease))
WHERE rank <= 5""")
RANKED_DISTRICTS_SQL = facts_cte("""
SELECT year, district, cases,
       CAST(row_number() OVER (PARTITION BY year ORDER BY cases DESC, district) AS INTEGER) AS rank
FROM (SELECT year, district, CAST(sum(cases) AS BIGINT) AS cases FROM facts GROUP BY year, district)""")
DISTRICT_PROFILE_SQL = facts_cte("""
SELECT district, CAST(sum(cases) AS BIGINT) AS total_cases, count(*) AS n_months,
       avg(cases) AS monthly_mean, stddev_samp(cases) AS monthly_std
FROM (SELECT district, month, sum(cases) AS cases FROM facts GROUP BY district, month)
GROUP BY district""")
ANOMALY_RATE_BY_DISTRICT_SQL = facts_cte("""
SELECT district, count(*) AS n_rows, count(*) FILTER (WHERE is_anomaly) AS n_anomalies,
       (count(*) FILTER (WHERE is_anomaly))::DOUBLE / count(*) AS anomaly_share,
       count(*) FILTER (WHERE is_anomaly) > 0 AS alert
FROM facts GROUP BY district""")
MONTHLY_SERIES_SQL = facts_cte(
    "SELECT disease, month, CAST(sum(cases) AS BIGINT) AS cases FROM facts GROUP BY disease, month")
ELIGIBLE_SERIES_SQL = facts_cte("""
SELECT disease, month, cases FROM (
  SELECT disease, month, CAST(sum(cases) AS BIGINT) AS cases,
         count(*) OVER (PARTITION BY disease) AS n
  FROM facts GROUP BY disease, month) WHERE n >= 18""")
EVALUATED_CASES_SQL = facts_cte(
    "SELECT * FROM facts WHERE disease IN (SELECT "
    + duckdb_normalize("disease") + " FROM model_scores)")
EXECUTIVE_SUMMARY_BY_YEAR_SQL = facts_cte("""
, cov AS (
  SELECT year, CAST(sum(cases) AS BIGINT) AS total_cases, count(DISTINCT district) AS n_districts,
         count(DISTINCT disease) AS n_diseases, count(DISTINCT facility) AS n_facilities
  FROM facts GROUP BY year),
d AS (SELECT year, district, CAST(sum(cases) AS BIGINT) AS c,
             row_number() OVER (PARTITION BY year ORDER BY sum(cases) DESC, district) AS r
      FROM facts GROUP BY year, district),
s AS (SELECT year, disease, CAST(sum(cases) AS BIGINT) AS c,
             row_number() OVER (PARTITION BY year ORDER BY sum(cases) DESC, disease) AS r
      FROM facts GROUP BY year, disease)
SELECT cov.*, d.district AS top_district, d.c AS top_district_cases,
       s.disease AS dominant_disease, s.c AS dominant_disease_cases
FROM cov JOIN d ON d.year = cov.year AND d.r = 1 JOIN s ON s.year = cov.year AND s.r = 1
""".replace("\n, cov AS", ", cov AS", 1))


def _reporting_delay_sql() -> str:
    n = duckdb_normalize
    return f"""
WITH r AS (
  SELECT DISTINCT report_id, CAST(date_trunc('month', month) AS DATE) AS month, received_at
  FROM case_counts
  WHERE {n('district')} IS NOT NULL AND {n('disease')} IS NOT NULL AND {n('facility')} IS NOT NULL
    AND month IS NOT NULL AND cases IS NOT NULL AND cases >= 0),
d AS (SELECT month, CAST(date_diff('day', last_day(month), CAST(received_at AS DATE)) AS INTEGER) AS delay
      FROM r)
SELECT month, count(*) AS n_reports, count(*) FILTER (WHERE delay > 60) AS n_late,
       (count(*) FILTER (WHERE delay > 60))::DOUBLE / count(*) AS late_share,
       quantile_cont(delay, 0.5)::DOUBLE AS median_delay_days, max(delay) AS max_delay_days
FROM d GROUP BY month"""


REPORTING_DELAY_BY_MONTH_SQL = _reporting_delay_sql()

MONTH_OVER_MONTH_BY_DISTRICT_DISEASE_SQL = facts_cte("""
, s AS (SELECT district, disease, month, CAST(sum(cases) AS BIGINT) AS cases FROM facts
        GROUP BY district, disease, month),
ranked AS (SELECT *, row_number() OVER (PARTITION BY district, disease ORDER BY month DESC) AS r FROM s),
picked AS (
  SELECT district, disease,
         max(month) FILTER (WHERE r = 1) AS last_month, max(cases) FILTER (WHERE r = 1) AS last_cases,
         max(month) FILTER (WHERE r = 2) AS prev_month, max(cases) FILTER (WHERE r = 2) AS prev_cases
  FROM ranked GROUP BY district, disease)
SELECT *, CASE WHEN prev_cases <> 0 THEN (last_cases - prev_cases) * 100.0 / prev_cases END AS change_pct,
       CASE WHEN prev_cases <> 0 THEN (last_cases - prev_cases) * 100.0 / prev_cases <= 0 END AS favourable
FROM picked""".replace("\n, s AS", ", s AS", 1))
SEASONAL_PROFILE_SQL = facts_cte("""
, s AS (SELECT disease, year(month) AS y, CAST(month(month) AS INTEGER) AS calendar_month,
               sum(cases) AS cases FROM facts GROUP BY disease, month),
t AS (SELECT *, count(*) OVER (PARTITION BY disease, y) AS n, sum(cases) OVER (PARTITION BY disease, y) AS total
      FROM s)
SELECT disease, calendar_month, avg(cases / total) AS mean_share, count(*) AS n_years
FROM t WHERE n = 12 AND total > 0 GROUP BY disease, calendar_month""".replace("\n, s AS", ", s AS", 1))
REPORTING_COMPLETENESS_SQL = facts_cte("""
, presence AS (SELECT DISTINCT district, facility, month FROM facts),
expected AS (
  SELECT DISTINCT p.district, p.facility, CAST(p.month + to_months(CAST(k AS INTEGER)) AS DATE) AS month
  FROM presence p, range(1, 13) AS r(k)
  WHERE CAST(p.month + to_months(CAST(k AS INTEGER)) AS DATE) <= (SELECT max(month) FROM facts)),
rep AS (SELECT district, month, count(*) AS n_reporting FROM presence GROUP BY district, month),
chk AS (SELECT e.district, e.month, count(*) AS n_expected, count(p.facility) AS n_expected_reported
        FROM expected e LEFT JOIN presence p
          ON p.district = e.district AND p.facility = e.facility AND p.month = e.month
        GROUP BY e.district, e.month)
SELECT coalesce(r.district, c.district) AS district, coalesce(r.month, c.month) AS month,
       coalesce(r.n_reporting, 0) AS n_reporting, coalesce(c.n_expected, 0) AS n_expected,
       coalesce(c.n_expected_reported, 0) AS n_expected_reported,
       c.n_expected_reported / c.n_expected AS completeness
FROM rep r FULL JOIN chk c ON r.district = c.district AND r.month = c.month""".replace(
    "\n, presence AS", ", presence AS", 1))
