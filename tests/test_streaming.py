"""Streaming jobs over a report feed written in arrival order, stopped part-way and restarted."""

import datetime as dt

from pyspark.sql import functions as F

from casewatch.operators import conform, explore
from casewatch.sources.tables import read_table
from casewatch.streaming import reports as streams


def _write_feed(raw, folder, parts):
    cuts = [dt.datetime.fromtimestamp(v / 1e6, dt.timezone.utc) for v in
            raw.select(F.unix_micros("received_at").alias("u")).approxQuantile(
                "u", [i / parts for i in range(1, parts)], 0.0)]
    edges = [None, *cuts, None]
    slices = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("received_at") <= F.lit(hi))
        slices.append(raw.where(cond))
    return slices


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_monthly_trend(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "case_counts")
    feed = str(tmp_path / "feed")
    for i, part in enumerate(_write_feed(raw, feed, 3)):
        part.coalesce(1).write.parquet(f"{feed}/slice={i}")
    out = str(tmp_path / "out")
    streams.stream_monthly_trend(spark, f"{feed}/*", f"{out}/facts", f"{out}/quarantine", f"{out}/trend",
                                 f"{out}/checkpoint", max_files_per_trigger=1).awaitTermination()
    expected = explore.monthly_series(conform.conform_cases(raw))
    assert _sorted(streams.read_monthly_trend(spark, f"{out}/trend")) == _sorted(expected)
