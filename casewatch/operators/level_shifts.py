"""Lasting changes in the level of a facility's counts.

A series is cut into runs so that counts stay close to their run's median, with a price per cut that
follows the series' usual month-to-month change. All series of one length are solved together in
numpy, by dynamic programming from the last month to the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators.conform import SERIES_KEYS
from casewatch.session import ship_package

#: Fewest facts in a run, and the price of a cut in mean absolute month-to-month differences.
RUN_LENGTH = 12
CUT_PRICE = 4


def best_cuts(counts: np.ndarray, run_length: int = RUN_LENGTH, cut_price: int = CUT_PRICE) -> np.ndarray:
    """For each series (a row of whole numbers) and start, where the run that starts there ends in the cheapest division.

    Costs are compared in whole numbers; ties go to fewer cuts, then to earlier ones. The first run
    starts at 0, the next one where it ends.
    """
    series, n = counts.shape
    # Large counts are added up as Python numbers, which do not overflow.
    kind = np.int64 if counts.max(initial=0) < 1 << 36 else object
    counts = counts.astype(kind)
    price = cut_price * np.abs(np.diff(counts, axis=1)).sum(axis=1)
    ends = np.full((series, n), n)
    # The cost of dividing what follows each start, times n - 1 to stay whole; its last digits count cuts.
    places = n + 1
    cost = [None] * (n + 1)
    for start in range(n - run_length, -1, -1):
        for end in [n, *range(start + run_length, n - run_length + 1)]:
            run = np.sort(counts[:, start:end], axis=1)
            half = (end - start) // 2
            spread = run[:, (end - start) - half:].sum(axis=1) - run[:, :half].sum(axis=1)
            total = spread * (n - 1) * places
            if end == n:
                cost[start] = total
                continue
            total = total + price * places + 1 + cost[end]
            better = total < cost[start]
            cost[start] = np.where(better, total, cost[start])
            ends[better, start] = end
    return ends


def level_shifts(facts: DataFrame, run_length: int = RUN_LENGTH, cut_price: int = CUT_PRICE) -> DataFrame:
    """The months from which a facility's counts of a disease stay at a new level.

    One row per cut: the first month of the new run, and the number of facts and median of
    the runs just before and after it. Months without a fact are skipped. Series too short for two
    runs have no cuts.
    """
    ship_package(facts.sparkSession)
    # A series has one fact a month, so its arrays are as long as the calendar.
    series = facts.groupBy(*SERIES_KEYS).agg(F.sort_array(F.collect_list(F.struct("month", "cases"))).alias("facts")).where(
        F.size("facts") >= 2 * run_length).select(*SERIES_KEYS, F.col("facts.month").alias("months"), F.col("facts.cases").alias("counts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(c) for c in batch["counts"]], np.int64)
            rows = []
            for size in np.unique(sizes):
                members = np.flatnonzero(sizes == size)
                counts = np.stack([batch["counts"][int(i)].values.to_numpy() for i in members])
                ends = best_cuts(counts, run_length, cut_price)
                for k in np.flatnonzero(ends[:, 0] < size):
                    runs, start = [], 0
                    while start < size:
                        runs.append((start, int(ends[k, start])))
                        start = runs[-1][1]
                    for (a, b), (_, c) in zip(runs, runs[1:]):
                        rows.append((int(members[k]), b, b - a, c - b, float(np.median(counts[k, a:b])), float(np.median(counts[k, b:c]))))
            at, first, before, after, level, new_level = zip(*rows) if rows else ((),) * 6
            months = [batch["months"][i][b].as_py() for i, b in zip(at, first)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[key].take(pa.array(at, pa.int64())) for key in SERIES_KEYS), pa.array(months, pa.date32()), pa.array(before, pa.int64()),
                 pa.array(after, pa.int64()), pa.array(level, pa.float64()), pa.array(new_level, pa.float64())],
                [*SERIES_KEYS, "month", "n_before", "n_after", "level_before", "level_after"])

    return series.mapInArrow(cut, "district string, disease string, facility string, month date, n_before long, n_after long, "
                                  "level_before double, level_after double")
