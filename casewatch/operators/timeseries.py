"""Monthly time series: gap filling, seasonal ARIMA forecasts, unit-root tests and timelines.

Spark builds every series at once (one aggregate over the facts) and hands
each series, a few dozen months long, to a small numpy routine through a
grouped pandas function. Series are independent, so they spread over all
executors, and a failure in one series is reported in its own row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from casewatch.functions.schemas import flat_schema
from casewatch.session import ship_package

HORIZON_RANGE = (3, 12)
# Upper bound on the partitions of the per-series fitting stage (a few series per task).
SERIES_PARTITION_CAP = 2000


def _key_fields(series: DataFrame, keys: tuple[str, ...]) -> list[StructField]:
    return [series.schema[k] for k in keys]


def spread_series(filled: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Hash-partition series over the executor cores before per-series model fitting.

    The series table is small in bytes but heavy in CPU, so adaptive
    execution must not merge it into a few partitions. An explicit
    repartition to a count other than the shuffle-partition setting stays in
    the plan as a user repartition, which is never coalesced; two tasks per
    core even out series of different lengths. The number of series is set
    by districts and diseases, not by data volume, so the count is capped
    (``casewatch.series.partitions`` overrides it) rather than left to grow
    with a large cluster's core count.
    """
    spark = filled.sparkSession
    ship_package(spark)
    configured = spark.conf.get("casewatch.series.partitions", None)
    count = int(configured) if configured else min(2 * max(spark.sparkContext.defaultParallelism, 1),
                                                   SERIES_PARTITION_CAP)
    if str(count) == spark.conf.get("spark.sql.shuffle.partitions"):
        count += 1
    return filled.repartition(count, *keys)


def _series_summary(series: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per series: first and last month, observed months, and a month -> cases map.

    A series holds one value per calendar month, so the map is bounded by the
    length of the calendar, not by the size of the fact table.
    """
    return series.groupBy(*keys).agg(
        F.min("month").alias("lo"), F.max("month").alias("hi"), F.count(F.lit(1)).alias("n_points"),
        F.map_from_entries(F.collect_list(F.struct("month", "cases"))).alias("values"))


def _expand(summary: DataFrame, keys: tuple[str, ...], zero, carry: tuple[str, ...] = ()) -> DataFrame:
    months = F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return summary.select(*keys, *carry, months, "values").select(
        *keys, *carry, "month", F.coalesce(F.col("values")[F.col("month")], zero).alias("cases"))


def fill_gaps(series: DataFrame, keys: tuple[str, ...] = ("disease",), min_points: int = 0) -> DataFrame:
    """Every month between each series' first and last month; months without facts get 0.

    Series with fewer than ``min_points`` observed months are left out. One
    grouping pass, no join: the series table is read once.
    """
    zero = F.lit(0).cast(series.schema["cases"].dataType)
    summary = _series_summary(series, keys)
    if min_points:
        summary = summary.where(F.col("n_points") >= min_points)
    return _expand(summary, keys, zero)


def sarima_forecast(series: DataFrame, keys: tuple[str, ...] = ("disease",), horizon: int = 6,
                    alpha: float = 0.2, params: tuple[float, float, float, float] | None = None,
                    min_points: int = 18) -> DataFrame:
    """Seasonal ARIMA(1,1,1)(1,1,1,12) forecasts with a central (1 - alpha) interval, per series.

    Series with fewer than ``min_points`` observed months give one
    ``too_short`` row; a fit that fails or gives non-finite values gives one
    ``failed`` row. Interior missing months count as 0. ``params`` fixes
    (phi, theta, Phi, Theta) instead of fitting them.
    """
    if not HORIZON_RANGE[0] <= horizon <= HORIZON_RANGE[1]:
        raise ValueError(f"horizon must lie in {HORIZON_RANGE}, got {horizon}")
    keys = tuple(keys)
    zero = F.lit(0).cast(series.schema["cases"].dataType)
    # every series goes through one grouped pass; short ones report themselves
    filled = _expand(_series_summary(series, keys), keys, zero, ("n_points",))
    fixed = None if params is None else np.asarray(params, dtype=float)
    schema = StructType(_key_fields(series, keys) + flat_schema(
        "step int, last_month date, forecast double, lower double, upper double, status string").fields)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        from casewatch.functions import sarima

        pdf = pdf.sort_values("month")
        key_values = {k: pdf[k].iloc[0] for k in keys}
        y = pdf["cases"].to_numpy(dtype=float)

        def single(status: str) -> pd.DataFrame:
            return pd.DataFrame([{**key_values, "step": None, "last_month": None, "forecast": None,
                                  "lower": None, "upper": None, "status": status}])

        if int(pdf["n_points"].iloc[0]) < min_points:
            return single("too_short")
        failed = single("failed")
        try:
            coef = fixed if fixed is not None else sarima.fit(y)
            mean, lower, upper = sarima.forecast(y, coef, horizon, alpha)
        except (ValueError, FloatingPointError, np.linalg.LinAlgError):
            return failed
        if not (np.all(np.isfinite(mean)) and np.all(np.isfinite(lower)) and np.all(np.isfinite(upper))):
            return failed
        out = pd.DataFrame({"step": np.arange(1, horizon + 1, dtype="int32"), "forecast": mean,
                            "lower": np.minimum(lower, mean), "upper": np.maximum(upper, mean)})
        for k, v in key_values.items():
            out[k] = v
        out["last_month"] = pdf["month"].iloc[-1]
        out["status"] = "ok"
        return out[[f.name for f in schema.fields]]

    fitted = spread_series(filled, keys).select(
        *keys, "n_points", "month", F.col("cases").cast("double").alias("cases")).groupBy(*keys).applyInPandas(
        run, schema)
    return fitted.select(
        *keys, "step", F.when(F.col("step").isNotNull(), F.add_months("last_month", F.col("step")))
        .alias("month"), "forecast", "lower", "upper", "status")


def forecast_error_by_horizon(series: DataFrame, keys: tuple[str, ...] = ("disease",), origins: int = 6,
                              horizon: int = 6, min_points: int = 18) -> DataFrame:
    """Rolling-origin accuracy of the seasonal ARIMA forecasts, by steps ahead.

    For each of the last ``origins`` months that still leave a full
    ``horizon`` of known months after them, the model is fitted on the months
    up to that origin and forecasts the next ``horizon`` months, which are
    then compared with what was reported. Output per series and step: how
    many forecasts were scored, their RMSE and MAE, and the share of actuals
    inside the 80% interval. Origins whose training months are fewer than
    ``min_points`` are skipped; a failed fit scores nothing.
    """
    keys = tuple(keys)
    filled = fill_gaps(series, keys, min_points)
    schema = StructType(_key_fields(series, keys) + flat_schema(
        "step int, n bigint, rmse double, mae double, coverage double").fields)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        from casewatch.functions import sarima

        pdf = pdf.sort_values("month")
        y = pdf["cases"].to_numpy(dtype=float)
        errors = {h: [] for h in range(1, horizon + 1)}
        inside = {h: [] for h in range(1, horizon + 1)}
        last_origin = len(y) - horizon
        for origin in range(max(min_points, last_origin - origins + 1), last_origin + 1):
            train = y[:origin]
            try:
                coef = sarima.fit(train)
                mean, lower, upper = sarima.forecast(train, coef, horizon)
            except (ValueError, FloatingPointError, np.linalg.LinAlgError):
                continue
            if not np.all(np.isfinite(mean)):
                continue
            for h in range(1, horizon + 1):
                actual = y[origin + h - 1]
                errors[h].append(actual - mean[h - 1])
                inside[h].append(lower[h - 1] <= actual <= upper[h - 1])
        rows = []
        for h in range(1, horizon + 1):
            e = np.asarray(errors[h])
            if len(e):
                rows.append({**{k: pdf[k].iloc[0] for k in keys}, "step": h, "n": len(e),
                             "rmse": float(np.sqrt(np.mean(e * e))), "mae": float(np.mean(np.abs(e))),
                             "coverage": float(np.mean(inside[h]))})
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return spread_series(filled, keys).select(
        *keys, "month", F.col("cases").cast("double").alias("cases")).groupBy(*keys).applyInPandas(run, schema)


def forecast_all_series(facts: DataFrame, horizon: int = 6, alpha: float = 0.2) -> DataFrame:
    """Seasonal ARIMA forecasts of every district-and-disease monthly series in one job."""
    keys = ("district", "disease")
    series = facts.groupBy(*keys, "month").agg(F.sum("cases").alias("cases"))
    return sarima_forecast(series, keys, horizon, alpha)


def adf_test(series: DataFrame, keys: tuple[str, ...] = ("disease",), min_points: int = 18,
             alpha: float = 0.05) -> DataFrame:
    """Augmented Dickey-Fuller test per series, with verdict and the differencing order needed."""
    keys = tuple(keys)
    filled = fill_gaps(series, keys, min_points)
    schema = StructType(_key_fields(series, keys) + flat_schema(
        "n_obs int, lag int, adf_stat double, p_value double, is_stationary boolean, "
        "diff_order int").fields)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        from casewatch.functions import adf

        pdf = pdf.sort_values("month")
        y = pdf["cases"].to_numpy(dtype=float)
        row = {k: pdf[k].iloc[0] for k in keys}
        result = adf.adf(y)
        if result is None:
            row.update(n_obs=None, lag=None, adf_stat=None, p_value=None, is_stationary=None,
                       diff_order=None)
        else:
            row.update(n_obs=result["n_obs"], lag=result["lag"], adf_stat=result["adf_stat"],
                       p_value=result["p_value"], is_stationary=bool(result["p_value"] < alpha),
                       diff_order=adf.differencing_order(y, alpha))
        out = pd.DataFrame([row])
        for c in ("n_obs", "lag", "diff_order"):
            out[c] = out[c].astype("Int32")
        return out[[f.name for f in schema.fields]]

    return spread_series(filled, keys).select(
        *keys, "month", F.col("cases").cast("double").alias("cases")).groupBy(*keys).applyInPandas(run, schema)


def _with_year_ends(filled: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Each gap-filled row with its series' last month T and the values at T and T-12."""
    w = Window.partitionBy(*keys)
    last = F.max("month").over(w)
    marked = filled.select(*keys, "month", "cases", last.alias("last_month"))
    y_last = F.max(F.when(F.col("month") == F.col("last_month"), F.col("cases"))).over(w)
    y_year_before = F.max(F.when(F.col("month") == F.add_months("last_month", -12), F.col("cases"))).over(w)
    return marked.select("*", y_last.alias("y_t"), y_year_before.alias("y_t12"))


def _naive_step(base: DataFrame):
    step = F.months_between(F.add_months("month", 12), "last_month").cast("int")
    value = (F.col("cases") + F.col("y_t") - F.col("y_t12")).cast("double")
    return step, value


def seasonal_naive_forecast(filled: DataFrame, keys: tuple[str, ...] = ("disease",),
                            horizon: int = 6) -> DataFrame:
    """The seasonal ARIMA model with all coefficients zero, computed inside the JVM.

    With zero coefficients the forecast at step h <= 12 is
    y[T+h-12] + y[T] - y[T-12] and the interval has zero width; each of the
    last twelve months of a gap-filled series yields the forecast one year on.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("the zero-coefficient forecast covers steps 1..12")
    base = _with_year_ends(filled, keys)
    step, value = _naive_step(base)
    return base.select(*keys, F.add_months("month", 12).alias("month"), step.alias("step"),
                       value.alias("forecast")).where(
        (F.col("step") >= 1) & (F.col("step") <= horizon) & F.col("forecast").isNotNull()).select(
        *keys, "month", "step", "forecast", F.col("forecast").alias("lower"), F.col("forecast").alias("upper"))


def timeline(history: DataFrame, forecast: DataFrame, keys: tuple[str, ...] = ("disease",)) -> DataFrame:
    """History rows and forecast rows (with interval bounds) of each series on one time axis.

    ``forecast`` is any forecast table with ``step``, ``month``, ``forecast``,
    ``lower`` and ``upper`` (for example ``sarima_forecast``); rows without a
    forecast (too short, failed) are left out. ``kind`` tells the rows apart.
    """
    past = history.select(*keys, "month", F.lit("history").alias("kind"), "cases")
    ahead = forecast.where(F.col("step").isNotNull()).select(
        *keys, "month", F.lit("forecast").alias("kind"), "step", "forecast", "lower", "upper")
    return past.unionByName(ahead, allowMissingColumns=True).select(
        *keys, "month", "kind", F.col("step").cast("int").alias("step"),
        F.col("cases").cast("bigint").alias("cases"), "forecast", "lower", "upper")


def forecast_timeline(series: DataFrame, horizon: int = 6, min_points: int = 18) -> DataFrame:
    """History and six-month zero-coefficient forecast of every eligible disease series on one axis.

    Each gap-filled month yields its history row and, when it lies in the
    last year, the forecast row one year on, in one pass over the series.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("the zero-coefficient forecast covers steps 1..12")
    keys = ("disease",)
    base = _with_year_ends(fill_gaps(series, keys, min_points), keys)
    step, value = _naive_step(base)
    history = F.struct(F.col("month").alias("month"), F.lit("history").alias("kind"),
                       F.lit(None).cast("int").alias("step"), F.col("cases").cast("bigint").alias("cases"),
                       F.lit(None).cast("double").alias("forecast"))
    ahead = F.struct(F.add_months("month", 12).alias("month"), F.lit("forecast").alias("kind"),
                     step.alias("step"), F.lit(None).cast("bigint").alias("cases"), value.alias("forecast"))
    keep = (step >= 1) & (step <= horizon) & value.isNotNull()
    rows = F.when(keep, F.array(history, ahead)).otherwise(F.array(history))
    return base.select(*keys, F.inline(rows)).select(
        "disease", "month", "kind", "step", "cases", "forecast",
        F.col("forecast").alias("lower"), F.col("forecast").alias("upper"))


def _filled_series_sql() -> str:
    """DuckDB: every eligible disease series with interior months filled with 0, as ``filled``."""
    from casewatch.operators.conform import CLEAN_FACTS_SQL

    return f"""
WITH facts AS ({CLEAN_FACTS_SQL}),
s AS (SELECT disease, month, sum(cases) AS cases FROM facts GROUP BY disease, month),
e AS (SELECT * FROM s WHERE disease IN (SELECT disease FROM s GROUP BY disease HAVING count(*) >= 18)),
b AS (SELECT disease, min(month) AS lo, max(month) AS hi FROM e GROUP BY disease),
spine AS (SELECT disease, hi, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
filled AS (SELECT sp.disease, sp.month, sp.hi, CAST(coalesce(e.cases, 0) AS BIGINT) AS cases
           FROM spine sp LEFT JOIN e ON e.disease = sp.disease AND e.month = sp.month)"""


FILLED_SERIES_SQL = _filled_series_sql()
FORECAST_TIMELINE_SQL = FILLED_SERIES_SQL + """,
fc AS (
  SELECT f.disease, CAST(f.month + INTERVAL 12 MONTH AS DATE) AS month,
         CAST(date_diff('month', f.hi, CAST(f.month + INTERVAL 12 MONTH AS DATE)) AS INTEGER) AS step,
         CAST(f.cases + t.cases - t12.cases AS DOUBLE) AS forecast
  FROM filled f
  JOIN filled t ON t.disease = f.disease AND t.month = f.hi
  JOIN filled t12 ON t12.disease = f.disease AND t12.month = CAST(f.hi - INTERVAL 12 MONTH AS DATE))
SELECT disease, month, 'history' AS kind, NULL::INTEGER AS step, cases, NULL::DOUBLE AS forecast,
       NULL::DOUBLE AS lower, NULL::DOUBLE AS upper FROM filled
UNION ALL
SELECT disease, month, 'forecast', step, NULL::BIGINT, forecast, forecast, forecast FROM fc
WHERE step BETWEEN 1 AND 6"""
