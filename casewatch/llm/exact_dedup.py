"""Exact de-duplication by sorting contents.

Texts count as equal when they are identical once white space is removed. The
rows are dealt into ranges of their content by sampled splitters, each range is
sorted so that equal contents lie side by side, and neighbours are compared in
full. Contents are shuffled this once. The splitters also divide into pieces by id, so a content
that a third of all rows share spreads over many tasks. Each hands on a single row for it,
and these few rows are merged by the content's SHA-256 and length, without the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.llm.common import documents

SPACE = r"[\x20\x09-\x0D]+"
#: Characters of a content that place it in a range; keeps the sampled splitters small.
SPLITTER_CHARS = 64
#: Pieces into which the splitters can divide the rows of one content.
PIECES = 64


def _content(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")


def content_groups(docs: DataFrame) -> DataFrame:
    """One row per document: the row that stays of its group, the group's size and hash.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty. Of equal
    texts the one with the most characters stays, then the smallest id (null
    last). Repeated rows count in ``group_size`` and are marked alike.
    """
    dealt = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        _content(F.col("text")).alias("content"),
    ).withColumn("prefix", F.substring("content", 1, SPLITTER_CHARS)).withColumn(
        "piece", F.pmod(F.xxhash64("doc_id"), F.lit(PIECES))).repartitionByRange("prefix", "piece")
    order = F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    # Rows of one prefix and piece already lie together, so this sorts and compares without another shuffle.
    found = dealt.groupBy("prefix", "piece", "content").agg(F.min(order).alias("stays"), F.count("*").alias("n")).select(
        F.sha2("content", 256).alias("text_sha256"), F.length("content").alias("length"), "stays", "n")
    groups = found.groupBy("text_sha256", "length").agg(F.min("stays").alias("stays"), F.sum("n").alias("group_size")).drop("length")
    rows = dealt.select("doc_id", order.alias("own"), F.sha2("content", 256).alias("text_sha256"))
    return rows.join(groups, "text_sha256").select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", F.col("own").eqNullSafe(F.col("stays")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; one of several repeated rows stays."""
    stay = (content_groups(docs).where("kept")
            .select(F.col("doc_id").alias("_stays"), F.col("text_sha256").alias("_content")).distinct())
    named = docs.withColumn("_hash", F.sha2(_content(F.col("text")), 256))
    same = (F.col("_hash") == F.col("_content")) & F.col("doc_id").eqNullSafe(F.col("_stays"))
    place = F.row_number().over(Window.partitionBy("_hash", "doc_id").orderBy(F.desc(F.length("text")), "text"))
    return named.join(stay, same, "left_semi").withColumn("_place", place).where("_place = 1").drop("_hash", "_place")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, one row per document."""
    return content_groups(documents(spark, tables_dir))
