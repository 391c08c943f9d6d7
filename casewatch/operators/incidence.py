"""Cases in proportion to the residents of a district."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.keys import duckdb_normalize, normalize_key
from casewatch.operators.conform import facts_cte


def district_incidence_rates(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Cases per 100,000 residents of every district and year, ranked within the year.

    The population of a year is the latest positive estimate for that year or an earlier one, by the
    year it is for, then by date of publication. Districts without one have nulls and take
    no rank. Years still running are not scaled up.
    """
    yearly = facts.groupBy("year", "district").agg(F.sum("cases").alias("cases"))
    # A row for each published estimate: a few per district.
    known = population.where("population > 0").select(
        normalize_key("district").alias("of"), F.struct("year", "published_on", "population_id", "population").alias("known"))
    matched = yearly.join(known, (F.col("district") == F.col("of")) & (F.col("known.year") <= F.col("year")), "left").groupBy(
        "year", "district", "cases").agg(F.max("known").alias("known"))
    rated = matched.select("year", "district", "cases", "known.population", F.col("known.year").alias("population_year"),
                           (F.col("cases") / F.col("known.population") * 100000).alias("rate_per_100k"))
    order = Window.partitionBy("year").orderBy(F.desc_nulls_last("rate_per_100k"), "district")
    return rated.withColumn("rank", F.when(F.col("rate_per_100k").isNotNull(), F.row_number().over(order)))


DISTRICT_INCIDENCE_RATES_SQL = facts_cte(f"""
, y AS (SELECT year, district, CAST(sum(cases) AS BIGINT) AS cases FROM facts GROUP BY ALL),
p AS (SELECT {duckdb_normalize('district')} AS district, year AS population_year, population, published_on, population_id
      FROM district_population WHERE population > 0),
j AS (
  SELECT y.*, p.population, p.population_year,
         row_number() OVER (PARTITION BY y.year, y.district ORDER BY p.population_year DESC, published_on DESC, population_id DESC) AS r
  FROM y LEFT JOIN p ON p.district = y.district AND p.population_year <= y.year)
SELECT year, district, cases, population, population_year, cases / population * 100000 AS rate_per_100k,
       CASE WHEN population IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY year ORDER BY cases / population DESC NULLS LAST, district) AS INTEGER) END AS rank
FROM j WHERE r = 1""".replace("\n, y AS", ", y AS", 1))
