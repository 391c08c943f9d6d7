"""The dashboard's data files, which have their own names, headings and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.functions.schemas import flat_schema
from casewatch.sources.csv import read_cases, read_scorecard
from casewatch.sources.workbooks import read_workbooks

#: Headings of delivered case files and the columns they fill.
CASE_HEADINGS = {
    "kecamatan": "district", "jenis_penyakit": "disease", "nama_faskes": "facility", "Tanggal": "month",
    "tahun": "year", "periode": "period", "jumlah_kasus": "cases", "is_anomaly": "is_anomaly",
}
#: Headings of delivered scorecards that differ from the columns they fill by more than case.
SCORECARD_HEADINGS = {"Penyakit": "disease_code", "Nama_Penyakit": "disease", "Model_Terbaik": "best_model"}
TOP_DISEASE_HEADINGS = {"Penyakit": "disease", "Total_Kasus": "total_cases"}
TIER_LABELS = {"high": "Rawan Tinggi", "medium": "Rawan Sedang", "low": "Rawan Rendah"}


def read_delivered_cases(spark: SparkSession, path: str, headings: dict[str, str] = CASE_HEADINGS) -> DataFrame:
    """Case files under the dashboard's headings, one row per data row, uncleaned; texts may hold line breaks."""
    return read_cases(spark, path, headings, multi_line=True).drop("report_id", "received_at")


def read_delivered_scorecard(spark: SparkSession, path: str, headings: dict[str, str] = SCORECARD_HEADINGS) -> DataFrame:
    """Model scorecards under the dashboard's headings, one row per data row, uncleaned."""
    return read_scorecard(spark, path, headings, multi_line=True).drop("score_id", "run_id", "run_at")


def read_top_disease_workbooks(spark: SparkSession, folder: str, headings: dict[str, str] = TOP_DISEASE_HEADINGS) -> DataFrame:
    """Top-disease workbooks: each row's workbook, its place in the sheet as ``rank``, disease and total."""
    return read_workbooks(spark, folder, flat_schema("workbook string, rank int, disease string, total_cases bigint"), headings=headings,
                          file_column="workbook", place_column="rank")
