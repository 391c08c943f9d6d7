"""Forecasts of districts and of the whole area that agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.operators.timeseries import HORIZON_RANGE, sarima_forecast
from casewatch.session import shared_dir


def reconcile(bases: DataFrame) -> DataFrame:
    """Adjust the ``base`` values of districts and total so that the districts add up to the total.

    ``bases`` has one row per ``disease``, ``district`` and ``month`` with ``base`` and ``weight``; a null
    district is the total. The sum of squared adjustments, each divided by its series'
    weight, is the least possible. The gap between the total and the sum of its
    districts is then shared by weight, so a series of weight 0 keeps its base.
    """
    together = Window.partitionBy("disease", "month")
    total = F.col("district").isNull()
    gap = F.sum(F.when(total, F.col("base")).otherwise(-F.col("base"))).over(together)
    share = F.when(F.sum("weight").over(together) > 0, gap / F.sum("weight").over(together)).otherwise(0.0)
    return bases.withColumn("forecast", F.col("base") + F.when(total, -F.col("weight")).otherwise(F.col("weight")) * share)


def reconciled_forecasts(facts: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecasts of every district and disease, and of each disease's total, that add up.

    They cover the ``horizon`` months after the latest month of all facts. Bases are seasonal ARIMA
    forecasts; where a series is too short or ended long ago, its mean monthly total
    stands in, which is also its weight.
    """
    if not HORIZON_RANGE[0] <= horizon <= HORIZON_RANGE[1]:
        raise ValueError(f"horizon must lie in {HORIZON_RANGE}, got {horizon}")
    shared_dir(facts.sparkSession)
    keys = ("disease", "district")
    districts = facts.groupBy(*keys, "month").agg(F.sum("cases").alias("cases")).checkpoint()
    totals = districts.groupBy("disease", F.lit(None).cast("string").alias("district"), "month").agg(F.sum("cases").alias("cases"))
    series = districts.unionByName(totals)
    # Series that ended before the latest month are forecast as far as the model goes.
    fitted = sarima_forecast(series, keys, HORIZON_RANGE[1]).where("status = 'ok'").select(
        "disease", F.col("district").alias("of"), "month", F.col("forecast").alias("fitted"))
    latest = districts.agg(F.max("month")).scalar()
    months = F.explode(F.sequence(F.add_months(latest, 1), F.add_months(latest, horizon), F.expr("INTERVAL 1 MONTH"))).alias("month")
    wanted = series.groupBy(*keys).agg(F.avg("cases").alias("weight")).select(*keys, "weight", months).alias("w")
    same = (F.col("w.disease") == F.col("f.disease")) & F.col("district").eqNullSafe(F.col("of")) & (F.col("w.month") == F.col("f.month"))
    bases = wanted.join(fitted.alias("f"), same, "left").select(
        "w.disease", "district", "w.month", "weight", F.coalesce("fitted", "weight").alias("base"))
    # Fitted once: reconciling reads the bases of each disease and month together.
    together = Window.partitionBy("disease", "month")
    of_total = lambda c: F.max(F.when(F.col("district").isNull(), F.col(c))).over(together)
    return reconcile(bases).select(
        "disease", "district", "month", F.col("base").alias("district_base"), F.col("forecast").alias("district_forecast"),
        of_total("base").alias("total_base"), of_total("forecast").alias("total_forecast")).where("district is not null")
