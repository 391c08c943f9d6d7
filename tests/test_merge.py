"""Merging report batches into a stored fact table: replays, later corrections and interrupted runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casewatch.operators import conform
from casewatch.plans import upsert
from casewatch.sources.tables import read_table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _split(raw, fractions):
    cuts = [dt.datetime.fromtimestamp(v / 1e6, dt.timezone.utc) for v in
            raw.select(F.unix_micros("received_at").alias("u")).approxQuantile("u", fractions, 0.0)]
    edges = [None, *cuts, None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("received_at") <= F.lit(hi))
        parts.append(raw.where(cond))
    return parts


class Stopped(Exception):
    pass


def test_merge_without_withdrawn_reports_joins_nothing(spark, odd_dir, tmp_path):
    reports = conform.valid_reports(read_table(spark, odd_dir, "case_counts"))
    kept = reports.join(upsert.withdrawn_reports(spark, str(tmp_path / "facts")), "report_id", "left_anti")
    assert kept.count() == reports.count() > 0
    assert "Join" not in kept._jdf.queryExecution().optimizedPlan().toString()
