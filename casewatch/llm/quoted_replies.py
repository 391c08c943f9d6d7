"""Conversations from messages that quote each other.

A reply repeats what it answers behind ``>`` marks, one more mark for each level.
The quoted passage, without marks and with white space evened out, has the same
hash as the answered message's own words; joining on it links the two. Where a
reply also quotes what its original quoted, both passages together name the
original, which tells equal short messages of different conversations apart.
Replies that quote only parts of messages are linked by their separate passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.common import stored

MARKS = r"^[ \t]*((?:>[ \t]*)*)"


def passage(text: Column, level: int) -> Column:
    """The lines of ``text`` behind exactly ``level`` quote marks, without the marks; null for each other line."""
    depth = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"[^>]", ""))
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.when(
        depth(line) == level, F.regexp_replace(line, MARKS, "") if level else line))


def passage_hash(*passages: Column) -> Column:
    """A hash of passages with even white space and lower case; null if the first is blank."""
    even = [F.lower(F.trim(F.regexp_replace(p, r"\s+", " "))) for p in passages]
    return F.when(even[0] != "", F.sha2(F.concat_ws("\n", *even), 256))


def separate_hashes(lines: Column) -> Column:
    """The hashes of the passages that blank lines or lines of other levels set apart; null if nothing does."""
    parts = F.split(F.array_join(lines, "\n", ""), r"\n\s*\n")
    return F.when(F.size(parts) > 1, F.array_distinct(F.array_compact(F.transform(parts, lambda part: passage_hash(part)))))


def latest_before(said: DataFrame, asked: DataFrame) -> DataFrame:
    """For each row of ``asked`` the latest message of ``said`` with its ``hash`` that came before it, as ``origin``.

    Both have ``hash`` and ``message_id``; rows without such a message are left out.
    Messages are divided into ranges of ids, and each range looks for its own latest
    messages first, so a greeting that everybody writes is spread over all ranges.
    """
    said = said.select("hash", "message_id", F.col("message_id").alias("said"))
    rows = stored(said.unionByName(asked.select("hash", "message_id", F.lit(None).cast("long").alias("said")))
                  .repartitionByRange("message_id").withColumn("range", F.spark_partition_id()), "passages")
    ranges = rows.groupBy("hash", "range").agg(F.max("said").alias("latest")).select("hash", "range", F.max("latest").over(
        Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("before_range"))
    inside = F.max("said").over(Window.partitionBy("hash", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("inside", inside).where("said is null").join(ranges, ["hash", "range"])
            .select("hash", "message_id", F.coalesce("inside", "before_range").alias("origin")).where("origin is not null"))


def reply_links(messages: DataFrame) -> DataFrame:
    """Each message's own words (``text``) and the message it answers (``reply_to``).

    ``messages`` has ``message_id``, rising with time, and ``text``. Of several
    messages with the quoted words the latest before the reply is taken, so links never
    form a circle. Quotes of unknown messages link to nothing.
    A reply that quotes no message in full answers the one with its most telling passage.
    """
    text = F.coalesce("text", F.lit(""))
    joined = lambda lines: F.array_join(lines, "\n")
    parts = stored(
        messages.where("message_id is not null").groupBy(F.col("message_id").cast("long").alias("message_id"))
        .agg(F.min(text).alias("whole"))
        .select("message_id", *(passage(F.col("whole"), level).alias(f"level{level}") for level in range(3)))
        .select("message_id", F.trim(F.regexp_replace(joined("level0"), r"^\s+|\s+$", "")).alias("text"),
                passage_hash(joined("level0")).alias("own"), passage_hash(joined("level0"), joined("level1")).alias("own_thread"),
                passage_hash(joined("level1")).alias("quoted"), passage_hash(joined("level1"), joined("level2")).alias("quoted_thread"),
                separate_hashes(F.col("level0")).alias("own_parts"), separate_hashes(F.col("level1")).alias("quoted_parts")),
        "messages")
    # A message found by its whole thread, whose mark makes the hash longer, goes before one found by its own words alone.
    whole = lambda own, thread: parts.select("message_id", F.explode(F.array(
        F.col(own), F.concat(F.lit("thread "), F.col(thread)))).alias("hash")).where("hash is not null")
    answered = (latest_before(whole("own", "own_thread"), whole("quoted", "quoted_thread")).groupBy("message_id")
                .agg(F.max_by("origin", F.length("hash")).alias("reply_to")))
    links = stored(parts.join(answered, "message_id", "left").select("message_id", "text", "reply_to", F.when(
        F.col("reply_to").isNull() & F.col("quoted").isNotNull(), F.coalesce("quoted_parts", F.array("quoted"))).alias("open")), "replies")
    asked = links.where("open is not null").select("message_id", F.explode("open").alias("hash"))
    if asked.isEmpty():
        return links.drop("open")
    said = parts.where("own is not null").select("message_id", F.explode(F.coalesce("own_parts", F.array("own"))).alias("hash"))
    # Greetings and the like are in many messages, so the rarest passage decides; then the latest message.
    found = stored(latest_before(said, asked).join(said.groupBy("hash").agg(F.count("*").alias("often")), "hash").groupBy("message_id")
                   .agg(F.max(F.struct((-F.col("often")).alias("rare"), "origin"))["origin"].alias("origin")), "answers")
    return links.join(found, "message_id", "left").select("message_id", "text", F.coalesce("reply_to", "origin").alias("reply_to"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotes, in conversations and reply order.

    Returns ``conversation_id`` (its first message), ``turn`` (replies between the two,
    from 0), ``message_id``, ``reply_to`` and ``text``, the message's own words. Repeated
    rows count once; rows without an id are left out, as nothing can answer them; a null
    text is empty. Each pass doubles how far up the replies every message has looked.
    """
    links = reply_links(messages)
    climb = stored(links.select("message_id", F.coalesce("reply_to", "message_id").alias("top"),
                                F.col("reply_to").isNotNull().cast("long").alias("turn")), "climb")
    while True:
        above = climb.select(F.col("message_id").alias("m"), F.col("top").alias("next"), F.col("turn").alias("more")).where("more > 0")
        climb = stored(climb.join(above, F.col("top") == F.col("m"), "left")
                       .select("message_id", F.coalesce("next", "top").alias("top"),
                               (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"), F.col("next").isNotNull().alias("moved")), "climb")
        if climb.where("moved").isEmpty():
            break
        climb = climb.drop("moved")
    return links.join(climb, "message_id").select(
        F.col("top").alias("conversation_id"), "turn", "message_id", "reply_to", "text")
