"""District risk: the current assessed tiers and tiers computed from the case facts.

District-level tables hold one row per district of the province's fixed
administrative list, so they stay small however large the fact table grows;
Spark's adaptive execution broadcasts them into joins after measuring them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.keys import duckdb_normalize, duckdb_strip, normalize_key, normalize_label
from casewatch.session import shared_dir, ship_package

# Tier names, from the highest group mean down.
TIERS = ("high", "medium", "low")


def latest_risk_assessment(risk_assessments: DataFrame, districts: DataFrame) -> DataFrame:
    """Each district's row from its most recent assessment, with its code and city.

    Most recent is the latest ``assessed_on``, then the larger ``round_id``
    and ``assessment_id``. The tier label is trimmed and lower-cased; labels
    other than high, medium and low become null.
    """
    payload = ("assessed_on", "round_id", "total_cases", "monthly_mean", "monthly_std", "risk_label")
    rows = risk_assessments.select(normalize_key("district").alias("district"), "assessment_id", *payload)
    latest = F.max_by(F.struct(*payload), F.struct("assessed_on", "round_id", "assessment_id"))
    picked = rows.where(F.col("district").isNotNull()).groupBy("district").agg(latest.alias("r"))
    label = normalize_label("r.risk_label")
    current = picked.select(
        "district", *[F.col(f"r.{c}").alias(c) for c in payload[:-1]],
        F.when(label.isin(*TIERS), label).alias("risk_tier"))
    reference = districts.select(F.upper(F.col("district")).alias("district"), "district_id", "city")
    return current.join(reference, "district", "left").select(
        "district", "district_id", "city", "assessed_on", "round_id", "total_cases",
        "monthly_mean", "monthly_std", "risk_tier")


def risk_tier_counts(current: DataFrame) -> DataFrame:
    """One row: districts currently high, medium and low; an empty tier gives 0."""
    return current.agg(*[F.count_if(F.col("risk_tier") == t).alias(t) for t in TIERS])


def risk_tier_shares(current: DataFrame) -> DataFrame:
    """Count and percentage of districts per tier present (the slices of a pie chart)."""
    counts = current.where(F.col("risk_tier").isNotNull()).groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("n_districts"))
    # at most three rows: the window total runs over the tiers, not the districts
    total = F.sum("n_districts").over(Window.partitionBy())
    return counts.select("risk_tier", "n_districts",
                         (F.lit(100.0) * F.col("n_districts") / total).alias("pct"))


def top_districts(current: DataFrame, k: int = 5) -> DataFrame:
    """The k districts with most assessed cases, ranked from 1, with their tier."""
    top = current.orderBy(F.desc("total_cases"), "district").limit(k)
    order = Window.orderBy(F.desc("total_cases"), "district")
    return top.select(F.row_number().over(order).alias("rank"), "district", "total_cases", "risk_tier")


def _tier_names(n_groups: int) -> list[str]:
    return [TIERS[i] if i < len(TIERS) else f"tier_{i + 1}" for i in range(n_groups)]


def district_risk_tiers(profile: DataFrame, k: int = 3) -> DataFrame:
    """High, medium and low tiers from the globally optimal three-range split of district totals.

    The split minimizes the within-group sum of squares (one-feature
    k-means solved exactly). Groups are named by descending mean; fewer
    distinct totals than k give fewer groups, named from high down.
    """
    ship_package(profile.sparkSession)
    totals = profile.select("district", F.col("total_cases").cast("bigint").alias("total_cases"))

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        from casewatch.functions.kmeans1d import optimal_ranges

        labels, _ = optimal_ranges(pdf["total_cases"].to_numpy(dtype=float), k)
        n_groups = int(labels.max()) + 1 if len(labels) else 0
        names = _tier_names(n_groups)
        # group 0 is the lowest range; the highest range is named first
        tier = [names[n_groups - 1 - g] for g in labels]
        return pd.DataFrame({"district": pdf["district"], "total_cases": pdf["total_cases"],
                             "risk_tier": tier})

    # One group holds one row per district of the fixed district list.
    return totals.groupBy(F.lit(0).alias("all_districts")).applyInPandas(
        split, "district string, total_cases bigint, risk_tier string")


def cluster_districts(profile: DataFrame, k: int = 3,
                      features: tuple[str, ...] = ("total_cases",), seeds: tuple[int, ...] = (1, 2, 3, 5, 8, 13, 21, 34),
                      max_iter: int = 200) -> DataFrame:
    """K-means clusters (0..k-1) of district profiles on standardized features.

    With the single default feature the exact optimal split is used, so the
    clustering reaches the global minimum. With several features MLlib
    K-means runs from several seeds and the lowest-cost model is kept.
    """
    if tuple(features) == ("total_cases",):
        tiers = district_risk_tiers(profile, k)
        names = _tier_names(k)
        cluster = F.lit(None).cast("int")
        for i, name in enumerate(names):
            cluster = F.when(F.col("risk_tier") == name, F.lit(i)).otherwise(cluster)
        return tiers.select("district", cluster.alias("cluster"))

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = profile.select("district", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                        for c in features])
    assembled = VectorAssembler(inputCols=list(features), outputCol="raw").transform(data)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled).select("district", "features")
    if len(seeds) > 1:
        # every restart reads the same standardized profile: cut its lineage once
        shared_dir(profile.sparkSession)
        scaled = scaled.checkpoint()
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(scaled)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    return best[1].transform(scaled).select("district", F.col("prediction").cast("int").alias("cluster"))


def label_risk_tiers(clustered: DataFrame) -> DataFrame:
    """Name clusters by the mean total cases of their districts: high, medium, low.

    Equal means rank the larger cluster number higher.
    """
    means = clustered.groupBy("cluster").agg(F.avg("total_cases").alias("mean_total"))
    order = Window.orderBy(F.desc("mean_total"), F.desc("cluster"))
    names = F.array(*[F.lit(t) for t in TIERS])
    # one row per cluster: the window runs over k rows
    named = means.select("cluster", F.element_at(names, F.row_number().over(order)).alias("risk_tier"))
    return clustered.join(named, "cluster").select("district", "cluster", "total_cases", "risk_tier")


def squared_silhouette(tiers: DataFrame, features: tuple[str, ...] = ("total_cases",)) -> float:
    """MLlib's silhouette (squared Euclidean distance) of a grouping, for many points or features.

    It needs only per-cluster sums, so it scales to any number of points, but
    it differs from the classical Euclidean definition of ``silhouette_score``.
    """
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        tiers.where(F.col("risk_tier").isNotNull()).select(
            *[F.col(c).cast("double").alias(c) for c in features], "risk_tier"))
    indexed = StringIndexer(inputCol="risk_tier", outputCol="cluster").fit(data).transform(data)
    return ClusteringEvaluator(predictionCol="cluster", distanceMeasure="squaredEuclidean").evaluate(indexed)


def silhouette_score(tiers: DataFrame, feature: str = "total_cases") -> DataFrame:
    """Mean silhouette of a grouping of districts on one feature (Euclidean distance).

    For each district, a is its mean distance to the rest of its tier and b
    the smallest mean distance to another tier. Sums of distances come from
    running counts and sums over each tier's sorted values, so the work is
    linear in districts times tiers; no pairs of districts are formed.
    """
    shared_dir(tiers.sparkSession)
    # one row per district, read five times below: compute it once
    points = tiers.select("district", F.col("risk_tier").alias("tier"),
                          F.col(feature).cast("double").alias("x")).where(F.col("tier").isNotNull()).checkpoint()
    stats = points.groupBy("tier").agg(F.count(F.lit(1)).alias("n_t"), F.sum("x").alias("s_t"))
    # the tiers present: a list of at most k names, reaching every point as one array
    all_tiers = stats.select(F.collect_list("tier")).scalar()
    members = points.select(F.col("tier").alias("against"), F.lit(None).cast("string").alias("district"),
                            F.lit(None).cast("string").alias("own"), "x", F.lit(0).alias("kind"))
    probes = points.select(F.explode(all_tiers).alias("against"), "district",
                           F.col("tier").alias("own"), "x", F.lit(1).alias("kind"))
    # members sort before probes at equal values, so running totals count values <= x
    w = (Window.partitionBy("against").orderBy("x", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = members.unionByName(probes).select(
        "*", F.sum(1 - F.col("kind")).over(w).alias("c_le"),
        F.sum(F.when(F.col("kind") == 0, F.col("x")).otherwise(0.0)).over(w).alias("s_le"))
    dist = running.where("kind = 1").join(stats.withColumnRenamed("tier", "against"), "against").select(
        "district", "own", "against", "n_t",
        (F.col("x") * F.col("c_le") - F.col("s_le") + (F.col("s_t") - F.col("s_le"))
         - F.col("x") * (F.col("n_t") - F.col("c_le"))).alias("d_sum"))
    per_point = dist.groupBy("district").agg(
        F.max(F.when(F.col("own") == F.col("against"), F.col("n_t"))).alias("n_own"),
        F.max(F.when(F.col("own") == F.col("against"),
                     F.try_divide(F.col("d_sum"), F.col("n_t") - 1))).alias("a"),
        F.min(F.when(F.col("own") != F.col("against"), F.col("d_sum") / F.col("n_t"))).alias("b"),
    )
    s = F.when((F.col("n_own") <= 1) | (F.greatest("a", "b") == 0) | F.col("b").isNull(), F.lit(0.0)) \
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    summary = per_point.agg(F.avg(s).alias("silhouette"), F.count(F.lit(1)).alias("n_districts"))
    n_tiers = stats.agg(F.count(F.lit(1)).alias("n_tiers"))
    return summary.select(
        F.when(n_tiers.select("n_tiers").scalar() >= 2, F.col("silhouette")).alias("silhouette"),
        "n_districts", n_tiers.select("n_tiers").scalar().alias("n_tiers"))


def risk_tier_comparison(current: DataFrame, computed: DataFrame) -> DataFrame:
    """Assessed tier next to the tier computed from the facts, per district in either."""
    assessed = current.select("district", F.col("risk_tier").alias("assessed_tier"),
                              F.col("total_cases").alias("assessed_total"))
    derived = computed.select("district", F.col("risk_tier").alias("computed_tier"),
                              F.col("total_cases").alias("computed_total"))
    both = assessed.join(derived, "district", "full_outer")
    agrees = F.when(F.col("assessed_tier").isNotNull() & F.col("computed_tier").isNotNull(),
                    F.col("assessed_tier") == F.col("computed_tier"))
    return both.select("district", "assessed_tier", "assessed_total", "computed_tier",
                       "computed_total", agrees.alias("agrees"))


def intervention_priorities(current: DataFrame, facts: DataFrame, k: int = 2) -> DataFrame:
    """Every high-risk district paired with each of the k dominant diseases, with the pair's cases.

    Sums per district and disease are computed and stored once, when the query
    is built, so the facts are read once. The city-wide ranking of diseases is
    derived from those sums and reaches each district row as one short array
    (k entries), so no join of two tables without a key is needed.
    """
    shared_dir(facts.sparkSession)
    sums = facts.groupBy("district", "disease").agg(F.sum("cases").alias("cases")).checkpoint()
    ranking = sums.groupBy("disease").agg(F.sum("cases").alias("total_cases"))
    order = Window.orderBy(F.desc("total_cases"), "disease")
    dominant = ranking.orderBy(F.desc("total_cases"), "disease").limit(k).select(
        F.row_number().over(order).alias("rank"), "disease")
    diseases = dominant.select(F.sort_array(F.collect_list(F.struct("rank", "disease"))).alias("d"))
    high = current.where(F.col("risk_tier") == "high").select(
        "district", F.explode(diseases.scalar()).alias("d"))
    pairs = high.select("district", F.col("d.disease").alias("disease"),
                        F.col("d.rank").alias("disease_rank"))
    return pairs.join(sums, ["district", "disease"], "left").select(
        "district", "disease", "disease_rank", F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"))


# DuckDB oracles.
def _latest_risk_sql() -> str:
    label = f"lower({duckdb_strip('risk_label')})"
    return f"""
SELECT r.district, d.district_id, d.city, r.assessed_on, r.round_id, r.total_cases, r.monthly_mean,
       r.monthly_std, CASE WHEN {label} IN ('high', 'medium', 'low') THEN {label} END AS risk_tier
FROM (SELECT {duckdb_normalize('district')} AS district, * EXCLUDE (district),
             row_number() OVER (PARTITION BY {duckdb_normalize('district')}
                                ORDER BY assessed_on DESC, round_id DESC, assessment_id DESC) AS rn
      FROM risk_assessments) r
LEFT JOIN districts d ON upper(d.district) = r.district
WHERE r.rn = 1 AND r.district IS NOT NULL"""


LATEST_RISK_ASSESSMENT_SQL = _latest_risk_sql()


def risk_cte(body: str) -> str:
    """Prefix a DuckDB query with ``current`` bound to the latest risk assessment."""
    return f"WITH current AS ({LATEST_RISK_ASSESSMENT_SQL})\n{body}"


RISK_TIER_COUNTS_SQL = risk_cte(
    "SELECT count(*) FILTER (WHERE risk_tier = 'high') AS high, "
    "count(*) FILTER (WHERE risk_tier = 'medium') AS medium, "
    "count(*) FILTER (WHERE risk_tier = 'low') AS low FROM current")
RISK_TIER_SHARES_SQL = risk_cte(
    "SELECT risk_tier, count(*) AS n_districts, 100.0 * count(*) / sum(count(*)) OVER () AS pct "
    "FROM current WHERE risk_tier IS NOT NULL GROUP BY risk_tier")
TOP_DISTRICTS_SQL = risk_cte(
    "SELECT CAST(row_number() OVER (ORDER BY total_cases DESC, district) AS INTEGER) AS rank, "
    "district, total_cases, risk_tier FROM current ORDER BY rank LIMIT 5")


def _intervention_sql() -> str:
    from casewatch.operators.conform import CLEAN_FACTS_SQL

    return f"""
WITH facts AS ({CLEAN_FACTS_SQL}),
current AS ({LATEST_RISK_ASSESSMENT_SQL}),
dom AS (
  SELECT disease, row_number() OVER (ORDER BY total DESC, disease) AS rank
  FROM (SELECT disease, sum(cases) AS total FROM facts GROUP BY disease)
  QUALIFY rank <= 2),
pairs AS (SELECT c.district, d.disease, d.rank FROM current c, dom d WHERE c.risk_tier = 'high')
SELECT p.district, p.disease, CAST(p.rank AS INTEGER) AS disease_rank,
       CAST(coalesce(sum(f.cases), 0) AS BIGINT) AS cases
FROM pairs p LEFT JOIN facts f ON f.district = p.district AND f.disease = p.disease
GROUP BY p.district, p.disease, p.rank"""


INTERVENTION_PRIORITIES_SQL = _intervention_sql()
