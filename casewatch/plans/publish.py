"""Publishing job: the five files that the dashboard reads, written under its own names, headings and labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from casewatch.functions.schemas import flat_schema
from casewatch.operators import explore, reports, risk, scorecard
from casewatch.operators.scorecard import SCORE_COLUMNS
from casewatch.sources.csv import read_typed_csv
from casewatch.sources.dashboard import CASE_HEADINGS, TIER_LABELS
from casewatch.sources.single_files import write_csv_file, write_workbook
from casewatch.sources.workbooks import read_workbooks

_SCORES = ", ".join(f"{c.upper()} double" for c in SCORE_COLUMNS)
#: The files and their columns.
FILES = {
    "data_bersih.csv.gz": "kecamatan string, jenis_penyakit string, nama_faskes string, Tanggal date, tahun int, periode string, "
                          "jumlah_kasus bigint, is_anomaly boolean",
    "Hasil_Clustering_Kecamatan.xlsx": "kecamatan string, total_kasus bigint, rata_rata_bulanan double, std_kasus double, risk_label string",
    "Top5_Penyakit.xlsx": "Penyakit string, Total_Kasus bigint",
    "Tabel_Evaluasi_4_Model.csv": f"Penyakit string, Nama_Penyakit string, {_SCORES}, Model_Terbaik string",
    "Ringkasan_ADF.xlsx": "Penyakit string, ADF_Statistic double, P_Value double, Stasioner boolean, Differencing_d int",
}


def _tables(facts: DataFrame, current_risk: DataFrame, model_scores: DataFrame, stationarity_tests: DataFrame) -> list[DataFrame]:
    """The tables behind ``FILES``, in that order, each with its columns in order."""
    label = reduce(lambda found, tier: found.when(F.col("risk_tier") == tier, F.lit(TIER_LABELS[tier])), TIER_LABELS, F)
    anomaly = F.initcap(F.col("is_anomaly").cast("string"))
    return [
        facts.select(*[c for c in CASE_HEADINGS.values() if c != "is_anomaly"], anomaly),
        current_risk.orderBy(F.desc("total_cases"), "district").select("district", "total_cases", "monthly_mean", "monthly_std", label),
        explore.dominant_diseases(facts).orderBy("rank").select("disease", "total_cases"),
        scorecard.latest_scorecard(model_scores).orderBy("disease_code", "disease").select("disease_code", "disease", *SCORE_COLUMNS, "best_model"),
        reports.latest_stationarity(stationarity_tests).orderBy("disease").select("disease", "adf_stat", "p_value", "is_stationary", "diff_order"),
    ]


def publish_dashboard_files(facts: DataFrame, current_risk: DataFrame, model_scores: DataFrame, stationarity_tests: DataFrame,
                            folder: str) -> None:
    """Write the five files into ``folder``; files of an earlier run are replaced.

    Nulls and empty texts become empty fields and cells. The facts are written in parallel
    and joined to one compressed file; the other tables have a row per district or disease.
    """
    for (name, columns), table in zip(FILES.items(), _tables(facts, current_risk, model_scores, stationarity_tests)):
        write = write_workbook if name.endswith(".xlsx") else write_csv_file
        write(table.toDF(*flat_schema(columns).names), f"{folder.rstrip('/')}/{name}")


def read_dashboard_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the five files as a typed table."""
    schema = flat_schema(FILES[name])
    if name.endswith(".xlsx"):
        return read_workbooks(spark, folder, schema, pattern=name)
    return read_typed_csv(spark, f"{folder.rstrip('/')}/{name}", schema, multi_line=True)


def _profile(table: DataFrame, name: str, schema: StructType) -> DataFrame:
    """One row per column of a file: how many rows and values it has, their sum or their first and last text."""
    rows = []
    for field in schema:
        text, number = isinstance(field.dataType, StringType), isinstance(field.dataType, NumericType)
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count("*").alias("n_rows"), F.count(field.name).alias("n_filled"),
            (F.sum(field.name).cast("double") if number else F.lit(None).cast("double")).alias("total"),
            (F.min(field.name) if text else F.lit(None).cast("string")).alias("lowest"),
            (F.max(field.name) if text else F.lit(None).cast("string")).alias("highest")))
    return table.agg(F.array(*rows).alias("columns")).select(F.lit(name).alias("file"), F.inline("columns"))


def profile_dashboard_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the published files hold, read back: one row per file and column."""
    return reduce(DataFrame.unionByName, (_profile(read_dashboard_file(spark, folder, name), name, flat_schema(columns))
                                          for name, columns in FILES.items()))
