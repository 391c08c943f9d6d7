"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole passes over a source come first; the
rest of its budget is a weighted sample (Efraimidis and Spirakis): each document
draws an exponential key divided by its quality weight, and documents are taken
in the order of their keys until the budget is used. The keys are hashed from
the document's id, so every run takes the same documents.

The order is never sorted as a whole. Word counts are summed by source and key
range first; only the range in which a budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.llm.common import WORD, documents, stored

SOURCE_WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for ordinary prose; 0.5 for texts under 50 words or with a mean word length outside 3 to 10."""
    mean = F.try_divide(F.length(text), size)
    return F.when((size >= 50) & mean.between(4, 11), F.lit(1.0)).otherwise(F.lit(0.5))


def sized_rows(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``_size`` in words, its sampling key ``_key`` and the key's range."""
    name = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), F.col("text"))).otherwise(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")))
    uniform = (F.pmod(name, F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return (docs.withColumn("_size", word_count(F.col("text")))
            .withColumn("_key", -F.log(uniform) / quality_weight(F.col("text"), F.col("_size")))
            .withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * KEY_RANGES).cast("int")))


def source_targets(by_source: DataFrame) -> DataFrame:
    """Each source's word budget, from one row (``source``, ``source_size``) per source.

    Sources in code-point order (null last) weigh 1, 2, 3, repeating, and share the
    words of all sources. No budget exceeds three times its source; the excess goes
    to the others by weight. The budgets follow from running sums over the sources
    in the order in which they would fill up. The list of sources is short, so
    these windows need no partitions.
    """
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    filling = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (by_source
            .withColumn("weight", weights[place % len(SOURCE_WEIGHTS)])
            .withColumn("most", F.col("source_size") * F.lit(float(MOST_PASSES)))
            .withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(
                F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def mixing_plan(sized: DataFrame) -> DataFrame:
    """One row per source: its budget, whole passes, and where the last, partial pass ends."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("_size").alias("source_size")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("passes", passes.cast("int"))
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    ranges = (sized.groupBy("source", "_range").agg(F.sum("_size").alias("words"))
              .withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("_range")) - F.col("words"))
              .select(F.col("source").alias("s"), F.col("_range").alias("end_range"), "before", "words"))
    ends = (targets.join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("before") < F.col("rest"))
                         & (F.col("rest") <= F.col("before") + F.col("words")), "left").drop("s", "words"))
    inside = (sized.join(ends.select(F.col("source").alias("s"), "end_range", "before", "rest"),
                         F.col("source").eqNullSafe(F.col("s")) & (F.col("_range") == F.col("end_range")))
              .groupBy("source", "_key", "doc_id", "before", "rest").agg(F.sum("_size").alias("words")))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("_key", "doc_id"))
    last = (inside.withColumn("middle", F.col("before") + running - F.col("words") / 2)
            .where("middle <= rest").groupBy(F.col("source").alias("s")).agg(F.max(F.struct("_key", "doc_id")).alias("last")))
    return (ends.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
            .select(F.col("source").alias("_source"), "source_size", "target", "passes", "end_range", "last"))


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with its source's plan and ``copies``, how often the mix takes the document."""
    sampled = (F.col("_range") < F.col("end_range")) | (
        (F.col("_range") == F.col("end_range")) & (F.struct("_key", "doc_id") <= F.col("last")))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("passes") + F.coalesce(sampled, F.lit(False)).cast("int")).drop("_source"))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    Needs ``doc_id``, ``text`` and ``source``; other columns pass through. A null
    text has no words, and null is a source like any other. Repeated rows with one
    id are taken or left together. An empty table gives an empty mix.
    """
    # The rows travel whole, so that their other columns cannot meet those of the plan.
    rows = docs.select("doc_id", "text", "source", F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"))
    slim = stored(sized_rows(docs.select("doc_id", "text", "source"), seed).drop("text"), "mixing")
    taken = with_copies(sized_rows(rows, seed), mixing_plan(slim)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and budget."""
    slim = stored(sized_rows(documents(spark, tables_dir).select("doc_id", "text", "source"), 17).drop("text"), "mixing")
    return with_copies(slim, mixing_plan(slim)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("copies") * F.col("_size")).alias("taken"), "source", "copies")
