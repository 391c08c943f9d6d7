"""Revision history, nowcasts, outbreak episodes and reconciled forecasts by their laws and worked cases."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewatch.operators import conform, history, outbreaks, reconcile
from casewatch.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return read_table(spark, odd_dir, "case_counts")


@pytest.mark.parametrize("quantile", [0.1, 0.5, 0.93])
def test_any_past_state_can_be_restored(spark, raw, quantile):
    when = dt.datetime.fromtimestamp(raw.select(F.unix_micros("received_at").alias("u")).approxQuantile("u", [quantile], 0.0)[0] / 1e6, dt.timezone.utc)
    columns = ["district", "disease", "facility", "month", "report_id", "cases"]
    restored = history.facts_at(history.case_revision_history(raw), when).select(columns)
    assert _rows(restored) == _rows(conform.conform_cases(raw.where(F.col("received_at") <= F.lit(when))).select(columns))


def test_later_reports_do_not_change_a_nowcast(spark, raw):
    as_of = dt.date(2024, 9, 1)
    early = raw.where(F.col("received_at") < F.lit(as_of).cast("timestamp")).repartition(5)
    found = _rows(history.nowcast_monthly_cases(raw, as_of))
    assert found == [pytest.approx(r) if isinstance(r, float) else r for r in _rows(history.nowcast_monthly_cases(early, as_of))]
    assert max(r[1] for r in found) == dt.date(2024, 7, 1)


def test_a_nowcast_grows_by_what_earlier_months_gained(spark):
    """Made-up reports: every month gains half of its first count when it is three months old."""
    rows, number = [], 0
    for k in range(6):
        month = dt.date(2024, 1 + k, 1)
        for facility, delay in (("A", 35), ("A", 36), ("B", 65)):
            number += 1
            rows.append((number, "d", "x", facility, month, 100 if facility == "A" else 50, None, dt.datetime(2024, 1 + k, 1) + dt.timedelta(delay)))
    raw = spark.createDataFrame(rows, "report_id long, district string, disease string, facility string, month date, cases long, "
                                      "is_anomaly boolean, received_at timestamp")
    found = {r.month.month: (r.age, r.reported, r.estimated) for r in history.nowcast_monthly_cases(raw, dt.date(2024, 7, 1)).collect()}
    assert found[5] == (2, 100, 150.0) and found[4] == (3, 150, 150.0)


def _facts(spark, cases):
    return spark.createDataFrame([("D", "X", f, m, n) for f, m, n in cases], "district string, disease string, facility string, month date, cases long")


def test_episodes_cross_new_year_and_end_at_gaps(spark):
    d = dt.date
    facts = _facts(spark, [("a", d(2022, 5, 1), 10), ("b", d(2022, 6, 1), 11), ("a", d(2023, 11, 1), 20), ("b", d(2023, 11, 1), 1), ("a", d(2023, 12, 1), 30),
                           ("a", d(2024, 1, 1), 60), ("a", d(2024, 3, 1), 60), ("a", d(2024, 4, 1), 50), ("a", d(2024, 5, 1), 60)])
    # The norms are 10.5 and 25.5: 21 cases reach twice the first, 50 miss twice the second.
    assert _rows(outbreaks.outbreak_episodes(facts)) == [
        ("D", "X", d(2023, 11, 1), d(2024, 1, 1), 3, 111, d(2024, 1, 1), 60, 60 / 25.5, False),
        ("D", "X", d(2024, 3, 1), d(2024, 3, 1), 1, 60, d(2024, 3, 1), 60, 60 / 25.5, False),
        ("D", "X", d(2024, 5, 1), d(2024, 5, 1), 1, 60, d(2024, 5, 1), 60, 60 / 25.5, True)]


def test_reconciled_values_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(8)
    rows = []
    for k in range(6):
        weights = rng.uniform(0, 50, 5) * (rng.random(5) > 0.3) * (k > 0)
        rows += [(f"x{k}", None if i == 4 else f"d{i}", dt.date(2024, 1, 1), float(w), float(b)) for i, (w, b) in enumerate(zip(weights, rng.normal(50, 30, 5)))]
    found = defaultdict(dict)
    for r in reconcile.reconcile(spark.createDataFrame(rows, "disease string, district string, month date, weight double, base double")).collect():
        found[r.disease][r.district] = r
    for disease, series in found.items():
        free = [s for s in series.values() if s.weight > 0]
        if not free:
            assert all(s.forecast == s.base for s in series.values())
            continue
        # Lagrange conditions: one row per free series and one for the sum.
        sign = [-1.0 if s.district is None else 1.0 for s in free]
        fixed = sum((-1.0 if s.district is None else 1.0) * s.base for s in series.values() if s.weight == 0)
        n = len(free)
        system = np.zeros((n + 1, n + 1))
        system[:n, :n], system[:n, n], system[n, :n] = np.diag([2 / s.weight for s in free]), sign, sign
        solved = np.linalg.solve(system, [2 * s.base / s.weight for s in free] + [-fixed])
        assert [s.forecast for s in free] == pytest.approx(solved[:n])
        assert all(s.forecast == s.base for s in series.values() if s.weight == 0)


def test_district_forecasts_add_up(spark, raw):
    facts = conform.conform_cases(raw).where("disease < 'F'").checkpoint()
    found = reconcile.reconciled_forecasts(facts, 3).collect()
    latest = facts.agg(F.max("month")).first()[0]
    assert min(r.month for r in found) > latest and len({r.month for r in found}) == 3
    assert len(found) == 3 * facts.select("district", "disease").distinct().count()
    sums = defaultdict(float)
    for r in found:
        sums[r.disease, r.month, r.total_forecast] += r.district_forecast
    assert len(sums) == 3 * len({r.disease for r in found})
    assert all(total == pytest.approx(key[2]) for key, total in sums.items())
