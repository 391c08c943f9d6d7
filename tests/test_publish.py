"""The dashboard's files: written, read back and compared with the tables they were made from."""

import gzip

import pandas as pd
import pytest

from casewatch import queries as q
from casewatch.operators import conform
from casewatch.plans import publish
from casewatch.sources import dashboard
from casewatch.sources.tables import read_table


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dashboard files"))
    facts = conform.conform_cases(read_table(spark, odd_dir, "case_counts"))
    for _ in range(2):  # a second run replaces the files
        publish.publish_dashboard_files(facts, q.latest_risk_assessment(spark, odd_dir), read_table(spark, odd_dir, "model_scores"),
                                        read_table(spark, odd_dir, "stationarity_tests"), folder)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_other_programs_read_them(spark, odd_dir, published):
    found = pd.read_csv(f"{published}/data_bersih.csv.gz", parse_dates=["Tanggal"])
    facts = q.conform_cases(spark, odd_dir)
    assert len(found) == facts.count() and found.jumlah_kasus.sum() == facts.groupBy().sum("cases").first()[0]


def test_top_diseases_stand_in_order_of_rank(spark, odd_dir, published):
    found = dashboard.read_top_disease_workbooks(spark, f"{published}/Top5_Penyakit.xlsx").orderBy("rank").collect()
    expected = q.dominant_diseases(spark, odd_dir).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [("Top5_Penyakit.xlsx", r.rank, r.disease, r.total_cases) for r in expected]


def test_profile_of_the_files(spark, odd_dir, published):
    found = {(r.file, r.column_name): r for r in publish.profile_dashboard_files(spark, published).collect()}
    facts = q.conform_cases(spark, odd_dir).toPandas()
    assert len(found) == 8 + 5 + 2 + 15 + 5
    cases, name, flag = (found["data_bersih.csv.gz", c] for c in ("jumlah_kasus", "nama_faskes", "is_anomaly"))
    assert (cases.n_rows, cases.n_filled, cases.total, cases.lowest) == (len(facts), len(facts), facts.cases.sum(), None)
    assert (name.total, name.lowest, name.highest) == (None, min(facts.facility), max(facts.facility))
    assert (flag.n_filled, flag.total, flag.lowest) == (facts.is_anomaly.notna().sum(), None, None)
