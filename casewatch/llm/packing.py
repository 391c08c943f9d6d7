"""Packing documents into training sequences of a fixed length, by best fit.

The plan is made from the histogram of lengths, not from the documents: lengths
are placed from long to short, each into the open sequences with the least room
that still fits, and sequences with equal contents are planned together with a
count. A plan so has a few rows per length however many documents there are.
Documents then take the planned slots: the n-th document of a length takes that
length's n-th slot.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.llm.common import documents, stored
from casewatch.llm.tokens import WORDS, encoder, tokenizer_file
from casewatch.session import ship_package

SEQUENCE_LENGTH = 2048
TEXTS_AT_ONCE = 200
SLOTS = "length int, first_rank long, last_rank long, first_sequence long, offset int"


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every document's token ids in pieces of at most ``length``; only longer documents are cut.

    Each document ends with id 0, so an empty or null text is one piece of length 1.
    """
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, WORDS).encode
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = [(doc, k, k * length, len(ids) // 4, zlib.crc32(ids), ids)
                        for doc, whole in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist()))
                        for k, ids in enumerate(whole[i:i + 4 * length] for i in range(0, len(whole), 4 * length))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, type=kind) for column, kind in zip(
                        zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for ``histogram[length]`` pieces of each length, as the rows of ``SLOTS``.

    A row gives the slots of the pieces ranked ``first_rank`` to ``last_rank``
    among their length: at ``offset`` in consecutive sequences.
    """
    slots, next_sequence = [], 0
    rooms: list[int] = []                      # room left in open sequences, ascending
    open_runs = defaultdict(list)              # room -> [(first sequence, number of sequences)]
    for length in sorted(histogram, reverse=True):
        rank, waiting = 1, histogram[length]
        while waiting:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = open_runs[room].pop()
                if count > waiting:
                    open_runs[room].append((first + waiting, count - waiting))
                if not open_runs[room]:
                    rooms.pop(at)
            else:
                room, first = capacity, next_sequence
                count = -(-waiting // (capacity // length))
                next_sequence += count
            taken = min(count, waiting)
            slots.append((length, rank, rank + taken - 1, first, capacity - room))
            rank, waiting = rank + taken, waiting - taken
            if room > length:
                if not open_runs[room - length]:
                    bisect.insort(rooms, room - length)
                open_runs[room - length].append((first, taken))
    return slots


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in the packed sequences.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other columns
    pass through. Rows are counted within shares of each length, so a length that
    a third of all rows have is ranked by many tasks. Repeated rows each get a
    place of their own. ``pieces`` is read several times: store it first.
    """
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    counts = pieces.groupBy("length", "_share").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(best_fit_plan(histogram, capacity), SLOTS)
    before = (F.sum("n").over(Window.partitionBy("length").orderBy("_share")) - F.col("n")).alias("_before")
    ranked = (pieces.withColumn("_rank", F.row_number().over(
                  Window.partitionBy("length", "_share").orderBy("doc_id", "piece")))
              .join(counts.select("length", "_share", before), ["length", "_share"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # The plan's size follows from the capacity alone, so every task can hold it.
    placed = ranked.join(F.broadcast(slots.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length"))
                         & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
    return (placed.withColumn("sequence_id", F.col("first_sequence") + F.col("_rank") - F.col("first_rank"))
            .select(*pieces.drop("_share").columns, "sequence_id", F.col("offset").cast("long").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where every piece of every document goes; see ``token_pieces`` and ``pack``."""
    return pack(stored(token_pieces(docs, tokenizer).drop("ids"), "pieces"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    packed = pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("length", F.col("length").cast("long"))
