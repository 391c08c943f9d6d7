"""Comparisons over time and between peers: the same facilities a year apart, moves between risk tiers,
models over all evaluation runs, and facilities far above their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.keys import duckdb_normalize, normalize_key, normalize_label
from casewatch.operators.conform import facts_cte
from casewatch.operators.risk import TIERS
from casewatch.operators.scorecard import MODELS
from casewatch.session import shared_dir

#: Models in the order that settles ties, with their error columns.
MODEL_ERRORS = {model: f"{model.lower()}_rmse" for model in MODELS}


def like_for_like_change(facts: DataFrame) -> DataFrame:
    """The yearly change in cases per district, disease and month, split by facilities that report in both years.

    ``matched`` and ``matched_before`` are the cases of facilities with facts in both months, ``added`` and
    ``lost`` those of facilities that began or stopped reporting. Every fact counts for its own month and
    for the one a year later, so both years meet in one grouping, without joining the facts to themselves.
    """
    shared_dir(facts.sparkSession)
    roles = F.explode(F.array(F.struct("month", F.col("cases").alias("now"), F.lit(None).cast("long").alias("before")),
                              F.struct(F.add_months("month", 12).alias("month"), F.lit(None).cast("long").alias("now"), F.col("cases").alias("before"))))
    pairs = facts.select("district", "disease", "facility", roles.alias("r")).groupBy("district", "disease", "facility", "r.month").agg(
        F.max("r.now").alias("now"), F.max("r.before").alias("before"))
    both, total = F.col("now").isNotNull() & F.col("before").isNotNull(), lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0))
    monthly = pairs.groupBy("district", "disease", "month").agg(
        total("now", F.lit(True)).alias("cases"), total("before", F.lit(True)).alias("cases_before"), F.count_if(both).alias("n_matched"),
        total("now", both).alias("matched"), total("before", both).alias("matched_before"), total("now", ~both).alias("added"),
        total("before", ~both).alias("lost"), F.count("now").alias("n_now"), F.count("before").alias("n_before")).checkpoint()
    first = monthly.where("n_before > 0").agg(F.min("month")).scalar()
    last = monthly.where("n_now > 0").agg(F.max("month")).scalar()
    change = F.when(F.col("matched_before") != 0, (F.col("matched") - F.col("matched_before")) / F.col("matched_before") * 100)
    return monthly.where(F.col("month").between(first, last)).drop("n_now", "n_before").withColumn("change_pct", change)


def facility_outliers_exact(facts: DataFrame, k: float = 3.0) -> DataFrame:
    """Facts above Q3 + k(Q3 - Q1) of the facility counts of the same district, disease and month, by exact quartiles."""
    group = ["district", "disease", "month"]
    quartiles = facts.groupBy(*group).agg(F.count("*").alias("n_facilities"), F.percentile("cases", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    fences = quartiles.select(*group, "n_facilities", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")).withColumn(
        "upper_fence", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    return facts.join(fences, group).where("cases > upper_fence").select(
        "district", "disease", "facility", "month", "cases", "n_facilities", "q1", "q3", "upper_fence")


def model_track_record(model_scores: DataFrame) -> DataFrame:
    """How each model did per disease over all evaluation runs: runs scored, runs won, and its mean error relative to the winner's.

    The lowest RMSE of a run wins, ties go by the order of ``MODEL_ERRORS``. Runs whose lowest RMSE
    is not above 0 are left out of ``mean_ratio``.
    """
    errors = [F.nullif(F.col(c), F.lit(float("nan"))) for c in MODEL_ERRORS.values()]
    runs = model_scores.dropDuplicates(["score_id"]).select(normalize_key("disease").alias("disease"), F.array(*errors).alias("errors")).where(
        "disease is not null").withColumn("lowest", F.array_min("errors"))
    place = F.array_position("errors", F.col("lowest"))
    models = F.array(*map(F.lit, MODEL_ERRORS))
    rows = runs.select("disease", "lowest", place.alias("winner"), F.posexplode(F.arrays_zip(models.alias("model"), F.col("errors").alias("rmse"))))
    ratio = F.when(F.col("lowest") > 0, F.col("col.rmse") / F.col("lowest"))
    return rows.groupBy("disease", F.col("col.model").alias("model")).agg(
        F.count("col.rmse").alias("n_scored"), F.count_if(F.col("winner") == F.col("pos") + 1).alias("n_wins"), F.avg(ratio).alias("mean_ratio"))


def risk_tier_changes(risk_assessments: DataFrame) -> DataFrame:
    """Every assessment that moves a district to another risk tier than its assessment before, which may lie several rounds back."""
    label = normalize_label("risk_label")
    rows = risk_assessments.select("assessment_id", normalize_key("district").alias("district"), "assessed_on", "round_id",
                                   F.when(label.isin(*TIERS), label).alias("to_tier")).where("district is not null and to_tier is not null")
    order = Window.partitionBy("district").orderBy("assessed_on", "round_id", "assessment_id")
    height = lambda c: -F.array_position(F.array(*map(F.lit, TIERS)), F.col(c))
    return rows.withColumn("from_tier", F.lag("to_tier").over(order)).withColumn("previous_on", F.lag("assessed_on").over(order)).where(
        "from_tier <> to_tier").select("assessment_id", "district", "assessed_on", "round_id", "from_tier", "to_tier", "previous_on",
                                       (height("to_tier") > height("from_tier")).alias("worsened"))


LIKE_FOR_LIKE_CHANGE_SQL = facts_cte("""
, months AS (SELECT min(month) + INTERVAL 12 MONTH AS first, max(month) AS last FROM facts),
p AS (
  SELECT coalesce(a.district, b.district) AS district, coalesce(a.disease, b.disease) AS disease,
         CAST(coalesce(a.month, b.month + INTERVAL 12 MONTH) AS DATE) AS month, a.cases AS now, b.cases AS before
  FROM facts a FULL JOIN facts b
    ON a.district = b.district AND a.disease = b.disease AND a.facility = b.facility AND a.month = b.month + INTERVAL 12 MONTH),
s AS (
  SELECT district, disease, month, coalesce(sum(now), 0) AS cases, coalesce(sum(before), 0) AS cases_before,
         count(*) FILTER (now IS NOT NULL AND before IS NOT NULL) AS n_matched,
         coalesce(sum(now) FILTER (before IS NOT NULL), 0) AS matched, coalesce(sum(before) FILTER (now IS NOT NULL), 0) AS matched_before,
         coalesce(sum(now) FILTER (before IS NULL), 0) AS added, coalesce(sum(before) FILTER (now IS NULL), 0) AS lost
  FROM p GROUP BY ALL)
SELECT district, disease, month, CAST(cases AS BIGINT) AS cases, CAST(cases_before AS BIGINT) AS cases_before, n_matched,
       CAST(matched AS BIGINT) AS matched, CAST(matched_before AS BIGINT) AS matched_before, CAST(added AS BIGINT) AS added,
       CAST(lost AS BIGINT) AS lost, CASE WHEN matched_before <> 0 THEN (matched - matched_before) / matched_before * 100 END AS change_pct
FROM s, months WHERE month BETWEEN first AND last""".replace("\n, months AS", ", months AS", 1))

FACILITY_OUTLIERS_EXACT_SQL = facts_cte("""
, g AS (
  SELECT district, disease, month, count(*) AS n_facilities, quantile_cont(CAST(cases AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(cases AS DOUBLE), 0.75) AS q3 FROM facts GROUP BY ALL)
SELECT f.district, f.disease, f.facility, f.month, f.cases, n_facilities, q1, q3, q3 + 3 * (q3 - q1) AS upper_fence
FROM facts f JOIN g USING (district, disease, month) WHERE f.cases > q3 + 3 * (q3 - q1)""".replace("\n, g AS", ", g AS", 1))

MODEL_TRACK_RECORD_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM model_scores),
l AS (
  SELECT score_id, {duckdb_normalize('disease')} AS disease, unnest(['LR', 'RF', 'XGB', 'SARIMA']) AS model, unnest([1, 2, 3, 4]) AS place,
         unnest([lr_rmse, rf_rmse, xgb_rmse, sarima_rmse]) AS e FROM s),
c AS (SELECT * REPLACE (CASE WHEN NOT isnan(e) THEN e END AS e) FROM l WHERE disease IS NOT NULL),
r AS (SELECT *, min(e) OVER (PARTITION BY score_id) AS lowest,
             row_number() OVER (PARTITION BY score_id ORDER BY e NULLS LAST, place) AS rank FROM c)
SELECT disease, model, count(e) AS n_scored, count(*) FILTER (rank = 1 AND e IS NOT NULL) AS n_wins,
       avg(e / lowest) FILTER (lowest > 0) AS mean_ratio FROM r GROUP BY ALL"""

RISK_TIER_CHANGES_SQL = f"""
WITH a AS (
  SELECT assessment_id, {duckdb_normalize('district')} AS district, assessed_on, round_id, {duckdb_normalize('risk_label', 'lower')} AS tier
  FROM risk_assessments),
b AS (
  SELECT *, lag(tier) OVER w AS from_tier, lag(assessed_on) OVER w AS previous_on
  FROM a WHERE district IS NOT NULL AND tier IN ('high', 'medium', 'low')
  WINDOW w AS (PARTITION BY district ORDER BY assessed_on, round_id, assessment_id))
SELECT assessment_id, district, assessed_on, round_id, from_tier, tier AS to_tier, previous_on,
       tier = 'high' OR from_tier = 'low' AS worsened
FROM b WHERE from_tier <> tier"""
