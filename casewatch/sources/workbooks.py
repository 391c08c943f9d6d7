"""Spreadsheet workbooks (XLSX): bulk reading of the first sheet of every workbook in a folder.

Spark has no XLSX source. An XLSX file is a zip archive of XML parts, so a
small Python step only opens each archive and returns the first sheet's XML
and the shared-string table as text; Spark itself splits cells out of the
XML, resolves shared strings with a join, places cells by their address
(empty cells are simply absent) and applies the declared schema by header
name. Each workbook is one row of the ``binaryFile`` source, so workbooks
are read in parallel.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructType, TimestampType)

from casewatch.functions.schemas import flat_schema
from casewatch.session import ship_package

# Day zero of spreadsheet date serial numbers (the 1900 date system as used since 1 March 1900).
SERIAL_EPOCH = "1899-12-30"

RISK_WORKBOOK_SCHEMA = flat_schema(
    "assessment_id bigint, round_id bigint, assessed_on date, district string, total_cases bigint, "
    "monthly_mean double, monthly_std double, risk_label string")
STATIONARITY_WORKBOOK_SCHEMA = flat_schema(
    "test_id bigint, run_id bigint, tested_at timestamp, disease string, n_obs int, adf_stat double, "
    "p_value double, is_stationary boolean, diff_order int")


def _plain_references(xml: str) -> str:
    """Numeric character references as the characters themselves; markup characters stay escaped."""
    import re

    named = {"<": "&lt;", ">": "&gt;", "&": "&amp;", '"': "&quot;", "'": "&apos;"}

    def character(match):
        code = match[1]
        char = chr(int(code[1:], 16) if code[0] == "x" else int(code))
        return named.get(char, char)

    return re.sub(r"&#(x[0-9A-Fa-f]+|[0-9]+);", character, xml)


def _first_sheet_parts(batches):
    """Unzip each workbook: the first sheet's XML and the shared-string XML, as text."""
    import io
    import re
    import zipfile

    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                names = set(archive.namelist())
                workbook = archive.read("xl/workbook.xml").decode("utf-8")
                rels = archive.read("xl/_rels/workbook.xml.rels").decode("utf-8")
                first = re.search(r'<sheet\b[^>]*?\br:id="([^"]+)"', workbook)
                target = "worksheets/sheet1.xml"
                if first:
                    rel = re.search(r'<Relationship\b[^>]*?Id="%s"[^>]*?Target="([^"]+)"'
                                    % re.escape(first.group(1)), rels) or re.search(
                        r'<Relationship\b[^>]*?Target="([^"]+)"[^>]*?Id="%s"' % re.escape(first.group(1)), rels)
                    if rel:
                        target = rel.group(1)
                sheet_name = target.lstrip("/") if target.startswith("/xl/") or target.startswith("xl/") \
                    else "xl/" + target
                sheet = archive.read(sheet_name.lstrip("/")).decode("utf-8")
                shared = archive.read("xl/sharedStrings.xml").decode("utf-8") \
                    if "xl/sharedStrings.xml" in names else ""
            rows.append((path, _plain_references(sheet), _plain_references(shared)))
        yield pd.DataFrame(rows, columns=["path", "sheet", "shared"])


def _xml_text(c: Column) -> Column:
    """Unescape the five predefined XML entities (ampersand last)."""
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def _runs_text(c: Column) -> Column:
    """Text of a string item: all <t> runs joined, phonetic runs left out."""
    plain = F.regexp_replace(c, r"(?s)<rPh\b.*?</rPh>", "")
    return _xml_text(F.array_join(F.regexp_extract_all(plain, F.lit(r"(?s)<t\b[^>]*>(.*?)</t>"), 1), ""))


def _cell_value(text: Column, kind: Column, target) -> Column:
    if isinstance(target, StringType):
        return text
    if isinstance(target, BooleanType):
        return F.when(text.isin("1", "true", "TRUE"), F.lit(True)).when(
            text.isin("0", "false", "FALSE"), F.lit(False))
    # narrow enough that subtracting the epoch and scaling to microseconds loses no digits
    number = text.try_cast("decimal(24,14)")
    if isinstance(target, DateType):
        return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(number).cast("int"))
    if isinstance(target, TimestampType):
        micros = F.round((number - F.lit(25569)) * F.lit(86400000000), 0).cast("bigint")
        return F.timestamp_micros(micros)
    if isinstance(target, (LongType, IntegerType)):
        return F.coalesce(text.try_cast(target), number.try_cast(target))
    if isinstance(target, DoubleType):
        return text.try_cast("double")
    return text.try_cast(target)


def read_workbooks(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.xlsx",
                   headings: dict[str, str] | None = None, file_column: str | None = None,
                   place_column: str | None = None) -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder``, typed by the header names.

    ``headings`` maps delivered headings to the schema's names. ``file_column`` takes the
    workbook's name and ``place_column`` the row's place below the header, from 1.
    Strings may be shared or inline; numbers, dates and date-times are
    numeric cells (dates as serial days); booleans are boolean cells; an
    absent cell is null. Text is kept exactly, white space included.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    parts = files.select("path", "content").mapInPandas(
        _first_sheet_parts, "path string, sheet string, shared string")
    cells = parts.select("path", F.explode(F.regexp_extract_all(
        "sheet", F.lit(r"(?s)<c\b[^>]*?/>|<c\b[^>]*?>.*?</c>"), 0)).alias("cell"))
    cells = cells.select(
        "path",
        F.regexp_extract("cell", r'^<c\b[^>]*?\br="([A-Z]+)[0-9]+"', 1).alias("col"),
        F.regexp_extract("cell", r'^<c\b[^>]*?\br="[A-Z]+([0-9]+)"', 1).cast("int").alias("row"),
        F.regexp_extract("cell", r'^<c\b[^>]*?\bt="([A-Za-z]+)"', 1).alias("kind"),
        F.regexp_extract("cell", r"(?s)<v>(.*?)</v>", 1).alias("v"),
        F.when(F.col("cell").contains("<is>"), _runs_text(F.col("cell"))).alias("inline"),
        F.col("cell").rlike(r"(?s)<v>").alias("has_v"))
    strings = parts.select("path", F.posexplode(F.regexp_extract_all(
        "shared", F.lit(r"(?s)<si>(.*?)</si>|<si/>"), 0)).alias("idx", "si")).select(
        "path", "idx", _runs_text(F.col("si")).alias("shared_text"))
    resolved = cells.join(
        strings, (cells.path == strings.path) & (cells.kind == "s")
        & (F.col("v").try_cast("int") == strings.idx), "left").select(
        cells.path, "col", "row", "kind",
        F.when(F.col("kind") == "s", F.col("shared_text"))
        .when(F.col("kind") == "inlineStr", F.col("inline"))
        .when(F.col("has_v"), _xml_text(F.col("v"))).alias("text"))
    header = resolved.where(F.col("row") == 1).select(
        "path", "col", F.lower(F.trim(F.col("text"))).alias("name"))
    if headings:
        known = {heading.lower(): name.lower() for heading, name in headings.items()}
        header = header.replace(known, subset="name")
    body = resolved.where(F.col("row") > 1).join(header, ["path", "col"])
    records = body.groupBy("path", "row").agg(
        F.map_from_entries(F.collect_list(F.struct("name", F.struct("text", "kind")))).alias("cells"))
    cols = []
    given = {file_column: F.element_at(F.split("path", "/"), -1), place_column: F.col("row") - 1}
    for field in schema.fields:
        if field.name in given:
            cols.append(given[field.name].cast(field.dataType).alias(field.name))
            continue
        cell = F.col("cells")[field.name.lower()]
        cols.append(_cell_value(cell["text"], cell["kind"], field.dataType).alias(field.name))
    return records.select(*cols)


DOMINANT_WORKBOOK_SCHEMA = flat_schema("rank int, disease string, total_cases bigint")


def read_dominant_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Top-disease workbooks (rank, disease, total cases) as typed rows."""
    return read_workbooks(spark, folder, DOMINANT_WORKBOOK_SCHEMA)


def read_risk_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """District risk-tier workbooks as typed risk-assessment rows."""
    return read_workbooks(spark, folder, RISK_WORKBOOK_SCHEMA)


def read_stationarity_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Stationarity-test workbooks as typed test rows."""
    return read_workbooks(spark, folder, STATIONARITY_WORKBOOK_SCHEMA)
