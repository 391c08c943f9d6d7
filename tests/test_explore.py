"""Known answers on a small fact table built by the test (districts, diseases and clinics are made up)."""

import datetime as dt

import pytest

from casewatch.operators import conform, explore

ROWS = [
    ("North", "Resp", "Clinic A", "2023-11-01", 10, False),
    ("North", "Resp", "Clinic A", "2023-12-01", 20, False),
    ("North", "Resp", "Clinic A", "2024-01-01", 90, True),
    ("North", "Gut", "Clinic A", "2023-12-01", 5, False),
    ("North", "Resp", "Clinic B", "2024-01-01", 15, False),
    ("South", "Resp", "Clinic C", "2023-11-01", 8, False),
    ("South", "Gut", "Clinic C", "2023-12-01", 12, False),
    ("South", "Gut", "Clinic C", "2024-01-01", 0, True),
    ("East", "Skin", "Clinic A", "2023-12-01", 13, False),
    ("East", "Skin", "Clinic A", "2024-01-01", 7, False),
]


def raw_reports(spark, rows):
    data = []
    for i, (d, s, f, m, c, a) in enumerate(rows):
        month = dt.date.fromisoformat(m) if m else None
        data.append((i + 1, d, s, f, month, c, a, dt.datetime(2024, 3, 1) + dt.timedelta(hours=i)))
    return spark.createDataFrame(
        data, "report_id bigint, district string, disease string, facility string, month date, "
              "cases bigint, is_anomaly boolean, received_at timestamp")


@pytest.fixture(scope="module")
def facts(spark):
    return conform.conform_cases(raw_reports(spark, ROWS)).cache()


def test_overview_kpis(facts):
    row = explore.overview_kpis(facts).first()
    assert tuple(row) == (180, 3, 3, 3, 2023, 2024)


def test_trend_and_change(facts):
    trend = [tuple(r) for r in explore.monthly_trend(facts).collect()]
    assert [c for _, c in trend] == [18, 50, 112]
    mom = explore.month_over_month(explore.monthly_trend(facts)).first()
    assert mom.change_pct == pytest.approx(124.0) and mom.favourable is False


def test_selection_and_anomalies(facts):
    assert tuple(explore.selection_summary(facts).first()) == (180, 10, 18.0)
    assert tuple(explore.anomaly_count(facts).first()) == (2, True)
    sel = explore.filter_cases(facts, district="  north ", disease="RESP", year=2024)
    assert tuple(explore.selection_summary(sel).first()) == (105, 2, 52.5)
    assert explore.anomaly_count(sel).first().n_anomalies == 1
    assert explore.month_over_month(explore.monthly_trend(sel)).first().change_pct is None
    east = explore.filter_cases(facts, district="East")
    assert tuple(explore.anomaly_count(east).first()) == (0, False)
    empty = explore.filter_cases(facts, district="East", disease="Resp")
    assert tuple(explore.selection_summary(empty).first()) == (0, 0, 0.0)
    assert explore.monthly_trend(empty).count() == 0
    assert tuple(explore.month_over_month(explore.monthly_trend(empty)).first()) == (None,) * 6


def test_rankings(facts):
    assert [tuple(r) for r in explore.district_totals(facts).collect()] == [
        ("NORTH", 140), ("EAST", 20), ("SOUTH", 20)]
    assert [tuple(r) for r in explore.disease_distribution(facts, 2).collect()] == [
        ("SKIN", 20), ("RESP", 143)]


def test_district_profile(facts):
    got = {r.district: (r.monthly_mean, r.monthly_std) for r in explore.district_profile(facts).collect()}
    assert got["NORTH"] == pytest.approx((46.6667, 51.0718), abs=1e-4)
    assert got["EAST"] == pytest.approx((10.0, 4.2426), abs=1e-4)
    assert got["SOUTH"] == pytest.approx((6.6667, 6.1101), abs=1e-4)


def test_zero_previous_month(spark):
    rows = ROWS + [("South", "Gut", "Clinic C", "2024-02-01", 4, False)]
    facts = conform.conform_cases(raw_reports(spark, rows))
    sel = explore.filter_cases(facts, district="South", disease="Gut")
    assert explore.month_over_month(explore.monthly_trend(sel)).first().change_pct is None


def test_conform_rules(spark):
    rows = ROWS + [
        (None, "Resp", "Clinic A", "2024-01-01", 3, False),   # null key: rejected
        ("North", "Resp", "Clinic A", None, 3, False),        # null month: rejected
        ("North", "Resp", "Clinic A", "2024-01-01", -1, False),  # negative: rejected
        (" north\t", "resp", "clinic a", "2024-01-17", 95, None),  # correction of the 90, arrives later
    ]
    raw = raw_reports(spark, rows)
    facts = conform.conform_cases(raw)
    grain = facts.where("district = 'NORTH' AND disease = 'RESP' AND facility = 'CLINIC A' "
                        "AND month = DATE'2024-01-01'").collect()
    assert len(grain) == 1 and grain[0].cases == 95 and grain[0].is_anomaly is None
    reasons = {r.report_id: r.reason for r in conform.quarantine_case_reports(raw).collect()}
    assert sorted(reasons.values()) == ["negative_cases", "null_key", "null_month"]
    # copies of a report change nothing, and row order is irrelevant
    doubled = raw.unionByName(raw).orderBy("received_at", ascending=False)
    assert sorted(map(tuple, conform.conform_cases(doubled).collect())) == sorted(map(tuple, facts.collect()))
