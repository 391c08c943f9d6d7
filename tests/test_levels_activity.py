"""Level shifts against a search of all divisions; activity summaries against exact counts."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewatch import queries as q
from casewatch.operators import level_shifts
from casewatch.plans import activity


def plain_cuts(counts, run_length, cut_price):
    """The cheapest division found by trying all; ties to fewer, then earlier cuts."""
    n, best = len(counts), None
    price = Fraction(cut_price * sum(abs(a - b) for a, b in zip(counts, counts[1:])), n - 1)

    def extend(cuts):
        nonlocal best
        runs = [counts[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
        cost = sum(abs(x - Fraction(median(map(Fraction, run)))) for run in runs for x in run) + price * len(cuts)
        best = min(best or (cost, len(cuts), cuts), (cost, len(cuts), cuts))
        for cut in range((cuts or [0])[-1] + run_length, n - run_length + 1):
            extend([*cuts, cut])

    extend([])
    return best[2]


@pytest.mark.parametrize("scale", [1, 1 << 40])
def test_cuts_match_a_search_of_all_divisions(scale):
    rng = random.Random(6)
    for n in (6, 9, 14):
        series = [[scale * (rng.randrange(4) + level * (i >= at)) for i in range(n)] for level in (0, 0, 3, 9) for at in rng.sample(range(n), 5)]
        for counts, ends in zip(series, level_shifts.best_cuts(np.array(series), 3, 1)):
            cuts, at = [], ends[0]
            while at < n:
                cuts.append(at)
                at = ends[at]
            assert cuts == plain_cuts(counts, 3, 1)


def test_a_planted_shift_is_found_and_a_spike_is_not(spark):
    months = [dt.date(2022 + k // 12, k % 12 + 1, 1) for k in range(40) if k != 5]
    rows = [("D", "X", "shift", m, 10 + k % 2 + 30 * (k >= 20)) for k, m in enumerate(months)]
    rows += [("D", "X", "spike", m, 10 + k % 2 + 90 * (k == 20)) for k, m in enumerate(months)] + [("D", "X", "short", m, k) for k, m in enumerate(months[:23])]
    facts = spark.createDataFrame(rows, "district string, disease string, facility string, month date, cases long")
    assert [tuple(r) for r in level_shifts.level_shifts(facts).collect()] == [("D", "X", "shift", months[20], 20, 19, 10.5, 40.0)]


def test_active_facilities_are_close_to_exact_counts(spark, odd_dir, tmp_path):
    facts = q.conform_cases(spark, odd_dir).checkpoint()
    rows = facts.select("district", "facility", "month", "cases").collect()
    number = lambda m: 12 * m.year + m.month
    latest = max(number(r.month) for r in rows)
    names, cases = defaultdict(set), defaultdict(int)
    for r in rows:
        for at in range(number(r.month), min(latest, number(r.month) + 11) + 1):
            for district in (r.district, None):
                names[district, at].add(r.facility)
                cases[district, at] += r.cases
    path = str(tmp_path / "activity")
    # Summaries of an earlier state, renewed for the months that changed.
    late = facts.where("month >= '2025-03-01' or month = '2023-02-01'")
    activity.store_activity(facts.where("month < '2025-03-01'").withColumn("cases", F.when(F.col("month") == "2023-02-01", 1).otherwise(F.col("cases"))), path)
    activity.refresh_activity(facts, late, path)
    found = {(r.district, number(r.month)): r for r in activity.active_facilities(spark, path).collect()}
    assert found.keys() == names.keys()
    for key, r in found.items():
        assert r.cases == cases[key] and abs(r.active_facilities - len(names[key])) <= 0.05 * len(names[key])
