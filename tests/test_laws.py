"""Laws of the queries whose values are approximate or learned, checked on the tables with odd rows."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from casewatch import queries as q
from casewatch.functions.kmeans1d import optimal_ranges


def test_approximate_counts_within_five_percent(spark, odd_dir):
    exact = q.overview_kpis(spark, odd_dir).first()
    approx = q.approx_overview_kpis(spark, odd_dir).first()
    assert (approx.total_cases, approx.first_year, approx.last_year) == (
        exact.total_cases, exact.first_year, exact.last_year)
    for col in ("n_districts", "n_diseases", "n_facilities"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]


def test_approximate_quantile_ranks(spark, odd_dir):
    facts = q.conform_cases(spark, odd_dir)
    got = {r.disease: r for r in q.approx_case_quantiles(spark, odd_dir).collect()}
    values = {}
    for r in facts.select("disease", "cases").collect():
        values.setdefault(r.disease, []).append(r.cases)
    for disease, cases in values.items():
        cases.sort()
        n = len(cases)
        row = got[disease]
        assert row.n_rows == n
        for value, p in ((row.p50, 0.5), (row.p90, 0.9)):
            ranks = [i + 1 for i, c in enumerate(cases) if c == value]
            target = math.ceil(p * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_forecast_interval_laws(spark, odd_dir):
    rows = q.forecast_all_series(spark, odd_dir).collect()
    series = {}
    for r in rows:
        series.setdefault((r.district, r.disease), []).append(r)
    assert {r.status for r in rows} <= {"ok", "too_short", "failed"}
    for group in series.values():
        ok = sorted((r for r in group if r.status == "ok"), key=lambda r: r.step)
        if not ok:
            assert len(group) == 1 and group[0].step is None
            continue
        assert [r.step for r in ok] == list(range(1, 7))
        widths = [r.upper - r.lower for r in ok]
        assert all(r.lower <= r.forecast <= r.upper for r in ok)
        assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))


def test_clusters_reach_the_optimal_split(spark, odd_dir):
    profile = q.district_profile(spark, odd_dir)
    totals = {r.district: float(r.total_cases) for r in profile.collect()}
    _, best = optimal_ranges(list(totals.values()), 3)
    groups = {}
    for r in q.cluster_districts(spark, odd_dir).collect():
        groups.setdefault(r.cluster, []).append(totals[r.district])
    sse = sum(sum((x - sum(g) / len(g)) ** 2 for x in g) for g in groups.values())
    assert sse == pytest.approx(best, rel=1e-9)
    tiers = q.district_risk_tiers(spark, odd_dir)
    means = {r.risk_tier: r.m for r in tiers.groupBy("risk_tier").agg(F.avg("total_cases").alias("m")).collect()}
    assert means["high"] > means["medium"] > means["low"]


def test_backtests_never_see_the_last_test_month(spark, odd_dir):
    features = q.backtest_features(spark, odd_dir)
    test = features.where("split = 'test'").groupBy("disease").agg(F.count(F.lit(1)).alias("n"))
    assert {r.n for r in test.collect()} == {6}
    last = features.groupBy("disease").agg(F.max("month").alias("m"))
    leaked = features.join(last, "disease").where(
        (F.col("split") == "train") & (F.col("month") >= F.add_months("m", -5)))
    assert leaked.count() == 0


def test_last_test_month_changes_no_prediction(spark):
    import datetime as dt

    from casewatch.operators import backtest

    def series(bump):
        rows = []
        for d, scale in (("a", 1.0), ("b", 3.0), ("c", 0.5)):
            for t in range(40):
                value = scale * (100 + 2 * t + (t % 12) * 3 + (7 * t) % 5)
                if t == 39:
                    value += bump
                rows.append((d, dt.date(2020 + t // 12, t % 12 + 1, 1), int(value)))
        return spark.createDataFrame(rows, "disease string, month date, cases bigint")

    def predictions(df):
        features = backtest.backtest_features(df)
        frames = [backtest.backtest_linear(features), backtest.backtest_forest(features),
                  backtest.backtest_boosted(features), backtest.backtest_sarima(df)]
        return sorted((r.disease, r.model, r.month, round(r.predicted, 6)) for f in frames for r in f.collect())

    assert predictions(series(0)) == predictions(series(5000))


def test_facility_outliers_are_complete(spark, odd_dir):
    from casewatch.operators import anomalies

    facts = q.conform_cases(spark, odd_dir)
    groups = defaultdict(list)
    for r in facts.collect():
        groups[r.district, r.disease, r.month].append((r.cases, r.facility))
    expected = []
    for group, members in groups.items():
        counts = sorted(cases for cases, _ in members)
        q1, q3 = (counts[math.ceil(p * len(counts)) - 1] for p in (0.25, 0.75))
        expected += [(*group, facility, cases) for cases, facility in members if cases > q3 + 3 * (q3 - q1)]
    listed = anomalies.facility_outliers(facts).select("district", "disease", "month", "facility", "cases")
    assert expected and sorted(map(tuple, listed.collect())) == sorted(expected)


def test_facility_outliers_on_a_built_group(spark):
    import datetime as dt

    from casewatch.operators import anomalies

    # made-up counts: nine clinics near 10 and one reporting 500
    month = dt.date(2024, 1, 1)
    rows = [("D", "X", f"C{i}", month, c) for i, c in enumerate([9, 10, 11, 10, 12, 9, 10, 11, 10, 500])]
    facts = spark.createDataFrame(rows, "district string, disease string, facility string, month date, cases bigint")
    got = anomalies.facility_outliers(facts).collect()
    assert [(r.facility, r.cases) for r in got] == [("C9", 500)]
