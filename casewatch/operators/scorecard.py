"""Forecast-model scorecards: the current scorecard, its long form, winners and audits.

A scorecard row holds the hold-out RMSE, MAE and R-squared of four model
families for one disease and evaluation run. Imported scorecards accumulate
run after run, so "current" means the latest run per disease, picked with a
map-side-combined aggregate rather than a sort of every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.keys import duckdb_normalize, duckdb_strip, normalize_key, strip_ws

# Model families of a scorecard, in the order that breaks RMSE ties.
MODELS = ("LR", "RF", "XGB", "SARIMA")
METRICS = ("rmse", "mae", "r2")
SCORE_COLUMNS = tuple(f"{m.lower()}_{k}" for m in MODELS for k in METRICS)


def _model_label(c: Column | str) -> Column:
    """Recorded winner label: trimmed of white space and upper-cased; null stays null."""
    return F.upper(strip_ws(c))


def latest_scorecard(model_scores: DataFrame) -> DataFrame:
    """Per normalized disease, the row of the latest run (``run_at``, then ``run_id``, ``score_id``)."""
    payload = ("disease_code", "run_id", "run_at", *SCORE_COLUMNS, "best_model")
    rows = model_scores.select(normalize_key("disease").alias("disease"), "score_id", *payload)
    latest = F.max_by(F.struct(*payload), F.struct("run_at", "run_id", "score_id")).alias("r")
    picked = rows.where(F.col("disease").isNotNull()).groupBy("disease").agg(latest)
    return picked.select(
        "disease", *[F.col(f"r.{c}").alias(c) for c in payload[:-1]],
        _model_label("r.best_model").alias("best_model"),
    )


def best_model_listing(scorecard: DataFrame, disease: str | None = None) -> DataFrame:
    """Each disease with its recorded winner, or only the one disease asked for."""
    df = scorecard
    if disease is not None:
        df = df.where(F.col("disease") == normalize_key(F.lit(disease)))
    return df.select("disease", "best_model")


def unpivot_scores(scorecard: DataFrame, disease: str | None = None) -> DataFrame:
    """Four rows per disease (LR, RF, XGB, SARIMA) of rmse, mae and r2; null scores stay rows."""
    df = scorecard
    if disease is not None:
        df = df.where(F.col("disease") == normalize_key(F.lit(disease)))
    entries = F.array(*[
        F.struct(F.lit(m).alias("model"),
                 *[F.col(f"{m.lower()}_{k}").alias(k) for k in METRICS])
        for m in MODELS
    ])
    return df.select("disease", F.inline(entries))


def _code_number(code: Column) -> Column:
    """The number after 'P' in a disease code (P2 -> 2); unparsable codes sort last."""
    return F.coalesce(F.expr("try_cast(substring(disease_code, 2) AS INT)"), F.lit(2**31 - 1))


def overall_best_model(scorecard: DataFrame) -> DataFrame:
    """The recorded winner of most diseases, its wins and the number of diseases scored.

    Ties go to the model owning the smallest disease code number, then to
    the model name. Null winners count towards the diseases only.
    """
    per_model = scorecard.groupBy("best_model").agg(
        F.count(F.lit(1)).alias("wins"),
        F.min(_code_number(F.col("disease_code"))).alias("first_code"),
    )
    choice = F.min_by(
        F.struct("best_model", "wins"),
        F.when(F.col("best_model").isNotNull(),
               F.struct((-F.col("wins")).alias("w"), "first_code", "best_model")),
    )
    agg = per_model.agg(choice.alias("c"), F.sum("wins").alias("n"))
    return agg.select(
        F.col("c.best_model").alias("best_model"),
        F.coalesce(F.col("c.wins"), F.lit(0)).cast("bigint").alias("wins"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_diseases"),
    )


def mean_model_error(scorecard: DataFrame, model: str = "RF") -> DataFrame:
    """Plain mean of one model's non-null RMSE over the diseases, and how many were scored."""
    name = model.strip().upper()
    if name not in MODELS:
        raise ValueError(f"model must be one of {MODELS}, got {model!r}")
    col = F.col(f"{name.lower()}_rmse")
    return scorecard.agg(F.avg(col).alias("mean_rmse"), F.count(col).alias("n_scores")).select(
        F.lit(name).alias("model"), "mean_rmse", "n_scores")


def _model_order(model: Column) -> Column:
    expr = F.lit(None).cast("int")
    for i, m in reversed(list(enumerate(MODELS))):
        expr = F.when(model == m, F.lit(i)).otherwise(expr)
    return expr


def select_best_model(scores: DataFrame, keys: tuple[str, ...] = ("disease",)) -> DataFrame:
    """Per disease, the model with the lowest non-null RMSE, ties in the order LR, RF, XGB, SARIMA.

    MAE and R-squared play no part; a disease with no RMSE at all gets nulls.
    """
    ordering = F.when(F.col("rmse").isNotNull(),
                      F.struct("rmse", _model_order(F.col("model")).alias("o")))
    best = F.min_by(F.struct("model", "rmse"), ordering).alias("b")
    return scores.groupBy(*keys).agg(best).select(
        *keys, F.col("b.model").alias("best_model"), F.col("b.rmse").alias("rmse"))


def pivot_scores(scores: DataFrame) -> DataFrame:
    """Long (disease, model, rmse, mae, r2) rows back to one wide row per disease."""
    cols = [
        F.max(F.when(F.col("model") == m, F.col(k))).alias(f"{m.lower()}_{k}")
        for m in MODELS for k in METRICS
    ]
    return scores.groupBy("disease").agg(*cols)


def build_scorecard(scores: DataFrame, ranking: DataFrame) -> DataFrame:
    """Wide scorecard from long scores: code 'P' + the disease's case rank, winner by lowest RMSE.

    ``ranking`` has one row per disease with its ``rank`` (see
    ``explore.disease_ranking``); a disease without facts gets a null code.
    """
    wide = pivot_scores(scores)
    winners = select_best_model(scores).select("disease", "best_model")
    codes = ranking.select("disease", F.concat(F.lit("P"), F.col("rank").cast("string"))
                           .alias("disease_code"))
    return (wide.join(codes, "disease", "left").join(winners, "disease", "left")
            .select("disease_code", "disease", *SCORE_COLUMNS, "best_model"))


def _lowest_rmse_model() -> Column:
    """The model with the smallest non-null RMSE in a wide row, ties in model order."""
    entries = F.array(*[
        F.struct(F.col(f"{m.lower()}_rmse").alias("rmse"), F.lit(i).alias("o"), F.lit(m).alias("model"))
        for i, m in enumerate(MODELS)
    ])
    scored = F.filter(entries, lambda e: e["rmse"].isNotNull())
    return F.array_min(scored)["model"]


def scorecard_winner_audit(model_scores: DataFrame) -> DataFrame:
    """Imported scorecard rows whose recorded winner is missing, unknown or not the lowest RMSE."""
    rows = model_scores.dropDuplicates(["score_id"]).select(
        "score_id", "run_id", normalize_key("disease").alias("disease"),
        _model_label("best_model").alias("recorded"), _lowest_rmse_model().alias("lowest"))
    issue = (F.when(F.col("recorded").isNull(), F.lit("missing"))
             .when(~F.col("recorded").isin(*MODELS), F.lit("unknown_label"))
             .when(~F.col("recorded").eqNullSafe(F.col("lowest")), F.lit("not_lowest")))
    return rows.withColumn("issue", issue).where(F.col("issue").isNotNull())


def regression_metrics(predictions: DataFrame, keys: tuple[str, ...] = ("disease",)) -> DataFrame:
    """RMSE, MAE and R-squared of hold-out predictions per key and model.

    R-squared is 1 - SSE/SST, so it can be negative; it is null when every
    actual is equal. Rows without a prediction are left out.
    """
    e = F.col("actual") - F.col("predicted")
    agg = predictions.where(F.col("predicted").isNotNull()).groupBy(*keys, "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        F.var_pop("actual").alias("var_actual"),
    )
    sst = F.col("var_actual") * F.col("n")
    r2 = F.when(F.col("var_actual") > 0, F.lit(1.0) - F.col("sse") / sst)
    return agg.select(*keys, "model", "n", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


# DuckDB oracles over the imported scorecards.
def _latest_scorecard_sql() -> str:
    cols = ", ".join(SCORE_COLUMNS)
    return f"""
SELECT disease, disease_code, run_id, run_at, {cols},
       upper({duckdb_strip('best_model')}) AS best_model
FROM (SELECT {duckdb_normalize('disease')} AS disease, *  EXCLUDE (disease),
             row_number() OVER (PARTITION BY {duckdb_normalize('disease')}
                                ORDER BY run_at DESC, run_id DESC, score_id DESC) AS rn
      FROM model_scores)
WHERE rn = 1 AND disease IS NOT NULL"""


LATEST_SCORECARD_SQL = _latest_scorecard_sql()


def scorecard_cte(body: str) -> str:
    """Prefix a DuckDB query with ``scorecard`` bound to the current scorecard."""
    return f"WITH scorecard AS ({LATEST_SCORECARD_SQL})\n{body}"


BEST_MODEL_LISTING_SQL = scorecard_cte("SELECT disease, best_model FROM scorecard")
# Long form of ``scorecard``: four rows per disease.
_LONG_SCORES_BODY = "\n UNION ALL ".join(
    f"SELECT disease, '{m}' AS model, {m.lower()}_rmse AS rmse, {m.lower()}_mae AS mae, "
    f"{m.lower()}_r2 AS r2 FROM scorecard" for m in MODELS)
# Lowest-RMSE model per disease of ``long``, ties in model order.
_BEST_OF_LONG_BODY = """
SELECT disease, CASE WHEN rmse IS NOT NULL THEN model END AS best_model, rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY disease ORDER BY rmse NULLS LAST,
         CASE model WHEN 'LR' THEN 0 WHEN 'RF' THEN 1 WHEN 'XGB' THEN 2 ELSE 3 END) AS rn
  FROM long) WHERE rn = 1"""
UNPIVOT_SCORES_SQL = scorecard_cte(_LONG_SCORES_BODY)
OVERALL_BEST_MODEL_SQL = scorecard_cte("""
, per_model AS (
  SELECT best_model, count(*) AS wins,
         min(coalesce(try_cast(substring(disease_code, 2) AS INTEGER), 2147483647)) AS first_code
  FROM scorecard WHERE best_model IS NOT NULL GROUP BY best_model),
pick AS (SELECT * FROM per_model ORDER BY wins DESC, first_code, best_model LIMIT 1)
SELECT (SELECT best_model FROM pick) AS best_model,
       CAST(coalesce((SELECT wins FROM pick), 0) AS BIGINT) AS wins,
       (SELECT count(*) FROM scorecard) AS n_diseases""".replace("\n, per_model", ", per_model", 1))
MEAN_MODEL_ERROR_SQL = scorecard_cte(
    "SELECT 'RF' AS model, avg(rf_rmse) AS mean_rmse, count(rf_rmse) AS n_scores FROM scorecard")
SELECT_BEST_MODEL_SQL = f"""
WITH scorecard AS ({LATEST_SCORECARD_SQL}),
long AS ({_LONG_SCORES_BODY})
{_BEST_OF_LONG_BODY}"""


def _audit_sql() -> str:
    lowest = "CASE " + " ".join(
        f"WHEN {m.lower()}_rmse IS NOT NULL AND " + " AND ".join(
            [f"({o.lower()}_rmse IS NULL OR {m.lower()}_rmse {'<' if j < i else '<='} {o.lower()}_rmse)"
             for j, o in enumerate(MODELS) if o != m]) + f" THEN '{m}'"
        for i, m in enumerate(MODELS)) + " END"
    return f"""
WITH rows AS (
  SELECT DISTINCT score_id, run_id, {duckdb_normalize('disease')} AS disease,
         upper({duckdb_strip('best_model')}) AS recorded, {lowest} AS lowest
  FROM model_scores),
flagged AS (
  SELECT *, CASE WHEN recorded IS NULL THEN 'missing'
                 WHEN recorded NOT IN ('LR', 'RF', 'XGB', 'SARIMA') THEN 'unknown_label'
                 WHEN recorded IS DISTINCT FROM lowest THEN 'not_lowest' END AS issue
  FROM rows)
SELECT * FROM flagged WHERE issue IS NOT NULL"""


SCORECARD_WINNER_AUDIT_SQL = _audit_sql()


def _build_scorecard_sql() -> str:
    from casewatch.operators.conform import CLEAN_FACTS_SQL

    return f"""
WITH facts AS ({CLEAN_FACTS_SQL}),
scorecard AS ({LATEST_SCORECARD_SQL}),
ranking AS (
  SELECT disease, row_number() OVER (ORDER BY total DESC, disease) AS rank
  FROM (SELECT disease, sum(cases) AS total FROM facts GROUP BY disease)),
long AS ({_LONG_SCORES_BODY}),
best AS ({_BEST_OF_LONG_BODY})
SELECT 'P' || r.rank AS disease_code, s.disease, {', '.join('s.' + c for c in SCORE_COLUMNS)},
       b.best_model
FROM scorecard s LEFT JOIN ranking r ON r.disease = s.disease LEFT JOIN best b ON b.disease = s.disease"""


BUILD_SCORECARD_SQL = _build_scorecard_sql()
