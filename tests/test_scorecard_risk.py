"""Scorecard and district-risk operators on small inputs built by the tests."""

import itertools
import random

import pytest

from casewatch.functions.kmeans1d import optimal_ranges
from casewatch.operators import risk, scorecard

# Hold-out RMSE, MAE and R-squared of four model families for five disease codes.
SCORES = {
    "P1": [(5507.08, 5169.84, -1.5065), (2474.27, 2150.86, 0.494), (4083.9, 3700.0, -0.3784),
           (14365.6, 14081.53, -16.0556), "RF"],
    "P2": [(5012.98, 4603.42, -0.3093), (2958.8, 2877.49, 0.5439), (3290.15, 2854.7, 0.436),
           (6151.65, 5518.85, -0.9716), "RF"],
    "P3": [(6064.05, 5104.95, -0.9432), (5253.14, 4929.66, -0.4583), (5601.52, 5079.8, -0.6581),
           (4558.57, 3916.97, -0.0981), "SARIMA"],
    "P4": [(2394.7, 1854.69, -0.5421), (2008.27, 1710.64, -0.0846), (2251.26, 2175.75, -0.3629),
           (1301.19, 1026.09, 0.5447), "SARIMA"],
    "P5": [(1210.71, 1095.18, 0.0391), (1595.46, 1297.81, -0.6687), (1509.28, 1193.46, -0.4933),
           (1816.22, 1633.07, -1.1625), "LR"],
}


def card(spark, codes=None):
    rows = []
    for i, (code, values) in enumerate(SCORES.items()):
        flat = [v for triple in values[:4] for v in triple]
        rows.append(((codes or {}).get(code, code), f"disease {i}", *flat, values[4]))
    cols = ", ".join(f"{c} double" for c in scorecard.SCORE_COLUMNS)
    return spark.createDataFrame(rows, f"disease_code string, disease string, {cols}, best_model string")


def test_unpivot_and_winners(spark):
    long = scorecard.unpivot_scores(card(spark))
    assert long.count() == 20
    best = {r.disease: r.best_model for r in scorecard.select_best_model(long).collect()}
    assert [best[f"disease {i}"] for i in range(5)] == ["RF", "RF", "SARIMA", "SARIMA", "LR"]


def test_overall_best_and_mean(spark):
    assert tuple(scorecard.overall_best_model(card(spark)).first()) == ("RF", 2, 5)
    reversed_codes = {f"P{i}": f"P{6 - i}" for i in range(1, 6)}
    assert scorecard.overall_best_model(card(spark, reversed_codes)).first().best_model == "SARIMA"
    row = scorecard.mean_model_error(card(spark)).first()
    assert row.mean_rmse == pytest.approx(2857.988) and row.n_scores == 5


def test_null_rmse_never_wins(spark):
    rows = [("d", "LR", None), ("d", "RF", 2.0), ("d", "XGB", 2.0), ("e", "LR", None)]
    scores = spark.createDataFrame(rows, "disease string, model string, rmse double")
    got = {r.disease: (r.best_model, r.rmse) for r in scorecard.select_best_model(scores).collect()}
    assert got == {"d": ("RF", 2.0), "e": (None, None)}


def test_regression_metrics(spark):
    rows = [("a", "M", 10.0, 12.0), ("a", "M", 20.0, 18.0), ("a", "M", 30.0, 33.0), ("a", "M", 40.0, 39.0),
            ("b", "M", 10.0, 40.0), ("b", "M", 20.0, 30.0), ("b", "M", 30.0, 20.0), ("b", "M", 40.0, 10.0),
            ("c", "M", 5.0, 4.0), ("c", "M", 5.0, 6.0), ("c", "M", 5.0, None)]
    df = spark.createDataFrame(rows, "disease string, model string, actual double, predicted double")
    got = {r.disease: r for r in scorecard.regression_metrics(df).collect()}
    assert (got["a"].rmse, got["a"].mae, got["a"].r2) == pytest.approx((2.121320, 2.0, 0.964), abs=1e-6)
    assert (got["b"].rmse, got["b"].mae, got["b"].r2) == pytest.approx((22.360680, 20.0, -3.0), abs=1e-6)
    assert got["c"].r2 is None and got["c"].n == 2


def brute_force_sse(values, k):
    xs = sorted(values)
    best = float("inf")
    for cuts in itertools.combinations(range(1, len(xs)), k - 1):
        groups = [xs[i:j] for i, j in zip((0, *cuts), (*cuts, len(xs)))]
        best = min(best, sum(sum((x - sum(g) / len(g)) ** 2 for x in g) for g in groups))
    return best


def test_optimal_ranges_match_exhaustive_search():
    rng = random.Random(7)
    for _ in range(30):
        values = [rng.choice([rng.randint(0, 50), rng.randint(0, 5000)]) for _ in range(rng.randint(3, 11))]
        labels, sse = optimal_ranges(values, 3)
        assert sse == pytest.approx(brute_force_sse(values, min(3, len(set(values)))), rel=1e-9, abs=1e-9)
        groups = {}
        for v, g in zip(values, labels):
            groups.setdefault(g, []).append(v)
        recomputed = sum(sum((x - sum(g) / len(g)) ** 2 for x in g) for g in groups.values())
        assert recomputed == pytest.approx(sse, rel=1e-9, abs=1e-9)


def profile(spark, totals):
    return spark.createDataFrame([(f"D{i}", t) for i, t in enumerate(totals)], "district string, total_cases bigint")


def test_tiers_and_silhouette(spark):
    tiers = risk.district_risk_tiers(profile(spark, [10, 12, 50, 54, 100, 110]))
    got = {r.total_cases: r.risk_tier for r in tiers.collect()}
    assert got == {10: "low", 12: "low", 50: "medium", 54: "medium", 100: "high", 110: "high"}
    sil = risk.silhouette_score(tiers).first()
    assert sil.silhouette == pytest.approx(0.887674, abs=1e-6) and sil.n_tiers == 3


def brute_silhouette(points):
    scores = []
    for i, (xi, ti) in enumerate(points):
        same = [abs(xi - x) for j, (x, t) in enumerate(points) if t == ti and j != i]
        others = {}
        for x, t in points:
            if t != ti:
                others.setdefault(t, []).append(abs(xi - x))
        if not same or not others:
            scores.append(0.0)
            continue
        a = sum(same) / len(same)
        b = min(sum(v) / len(v) for v in others.values())
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_silhouette_matches_pairwise_definition(spark):
    rng = random.Random(3)
    rows = [(f"D{i}", rng.randint(0, 40), rng.choice(["high", "medium", "low"])) for i in range(25)]
    rows += [("DUP", rows[0][1], rows[0][2])]  # a repeated value
    df = spark.createDataFrame(rows, "district string, total_cases bigint, risk_tier string")
    got = risk.silhouette_score(df).first().silhouette
    assert got == pytest.approx(brute_silhouette([(x, t) for _, x, t in rows]), abs=1e-9)


def test_fewer_distinct_totals_than_tiers(spark):
    tiers = risk.district_risk_tiers(profile(spark, [5, 5, 9]))
    assert {r.total_cases: r.risk_tier for r in tiers.collect()} == {5: "medium", 9: "high"}
    assert risk.silhouette_score(risk.district_risk_tiers(profile(spark, [4, 4]))).first().silhouette is None


def test_cluster_districts_reaches_optimum(spark):
    totals = [3, 8, 20, 21, 22, 70, 75, 300, 310, 320]
    clusters = risk.cluster_districts(profile(spark, totals)).collect()
    groups = {}
    for r in clusters:
        groups.setdefault(r.cluster, []).append(totals[int(r.district[1:])])
    sse = sum(sum((x - sum(g) / len(g)) ** 2 for x in g) for g in groups.values())
    assert sse == pytest.approx(brute_force_sse(totals, 3), rel=1e-9)


def test_tier_counts_and_shares(spark):
    current = spark.createDataFrame([("A", "high"), ("B", "medium"), ("C", "medium"), ("D", None)],
                                    "district string, risk_tier string")
    assert tuple(risk.risk_tier_counts(current).first()) == (1, 2, 0)
    shares = {r.risk_tier: r.pct for r in risk.risk_tier_shares(current).collect()}
    assert shares == pytest.approx({"high": 100 / 3, "medium": 200 / 3})


def test_squared_silhouette_form(spark):
    tiers = risk.district_risk_tiers(profile(spark, [10, 12, 50, 54, 100, 110]))
    assert risk.squared_silhouette(tiers) == pytest.approx(0.983844, abs=1e-6)


def test_multi_feature_clusters_are_nearest_mean(spark):
    import math

    rng = random.Random(11)
    rows = [(f"D{i}", rng.choice([100, 1000, 5000]) + rng.randint(0, 300), float(rng.randint(1, 90)),
             None if i % 7 == 0 else float(rng.randint(1, 40))) for i in range(40)]
    prof = spark.createDataFrame(rows, "district string, total_cases bigint, monthly_mean double, "
                                       "monthly_std double")
    features = ("total_cases", "monthly_mean", "monthly_std")
    got = {r.district: r.cluster for r in risk.cluster_districts(prof, 3, features).collect()}
    data = {d: [float(t), m, s if s is not None else 0.0] for d, t, m, s in rows}
    cols = list(zip(*data.values()))
    means = [sum(c) / len(c) for c in cols]
    sds = [math.sqrt(sum((v - m) ** 2 for v in c) / (len(c) - 1)) for c, m in zip(cols, means)]
    z = {d: [(v - m) / s for v, m, s in zip(vals, means, sds)] for d, vals in data.items()}
    centers = {}
    for d, c in got.items():
        centers.setdefault(c, []).append(z[d])
    centers = {c: [sum(x) / len(pts) for x in zip(*pts)] for c, pts in centers.items()}
    for d, c in got.items():
        own = math.dist(z[d], centers[c])
        assert all(own <= math.dist(z[d], other) + 1e-9 for other in centers.values())
