"""Removing passages that repeat, within a document or across documents.

A passage of 35 words that starts in two places must be found wherever it lies in
them. Hashing every passage would shuffle a row per word. Instead, shorter anchors
are hashed only at some positions: those whose remainder modulo 21 is in a
difference cover. Whatever the two places are, within 21 words they have a common
anchor at positions of the cover. Only passages around a repeated anchor are then
hashed in full and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.llm.common import documents, mix, run_hashes, text_bytes, word_hashes, word_starts
from casewatch.session import ship_package

#: Any two remainders modulo 21 reach two of these by the same step.
PERIOD = 21
COVER = np.array([0, 1, 4, 14, 16])
PASSAGE_WORDS = 35
DOCS_AT_ONCE = 2000

PLACES = "key long, doc long, place long, known boolean"


def _places(batch: pa.RecordBatch, hashes: list[np.ndarray], places: list[np.ndarray]) -> pa.RecordBatch:
    """One row per place that another task must compare.

    Repeats within the batch are known here, so only one of them keeps the key that
    meets other batches; a passage in a third of all documents gives one such row
    per batch. The others get a key of their own.
    """
    keys = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    counts = [len(h) for h in hashes]
    owners = np.repeat(batch["doc"].to_numpy(), counts)
    # The upper half of a place tells documents with one id apart.
    where = (np.concatenate(places) if places else np.empty(0, np.int64)) + (np.repeat(batch["twin"].to_numpy(), counts).astype(np.int64) << 32)
    _, first, group, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    known = count[group] > 1
    spare = known.copy()
    spare[first] = False
    keys = np.where(spare, mix(owners.astype(np.uint64) * np.uint64(0xA0761D6478BD642F) + where.astype(np.uint64)), keys)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owners), pa.array(where), pa.array(known)],
                                      ["key", "doc", "place", "known"])


def _own(places: pa.ListScalar, twin: pa.Scalar) -> np.ndarray:
    """The places of one document among those of all documents with its id."""
    places = places.values.to_numpy() if places.is_valid else np.empty(0, np.int64)
    return places[places >> 32 == twin.as_py()] & 0xFFFFFFFF


def _repeated(places: DataFrame) -> DataFrame:
    """The places whose key occurs elsewhere too, by document id."""
    more = F.count("*").over(Window.partitionBy("key")) > 1
    return (places.withColumn("more", more).where("known or more")
            .groupBy("doc").agg(F.collect_list("place").alias("places")))


def remove_repeats(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, its text without repeats.

    Every word goes that is part of a run of ``passage_words`` words (over 21) whose
    words also start anywhere else; all copies go. Kept words are joined by
    one space. A null or empty text has no words. Rows with a null or repeated id
    are documents of their own.
    """
    anchor_words = passage_words - PERIOD + 1
    ship_package(docs.sparkSession)
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt once; Spark reuses this shuffle for all three passes over the texts.
    doc_id = F.col("doc_id").cast("long")
    texts = (docs.select(F.coalesce(doc_id, F.xxhash64("text")).alias("doc"), doc_id.alias("doc_id"), "text").repartition(n, "doc")
             .withColumn("twin", F.row_number().over(Window.partitionBy("doc").orderBy("text", "doc_id"))))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                yield batch.slice(at, DOCS_AT_ONCE)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, places = [], []
            for octets in text_bytes(batch["text"]):
                words = word_hashes(octets)
                runs = run_hashes(words, anchor_words) if len(words) >= passage_words else words[:0]
                at = (np.arange(0, len(runs) + PERIOD, PERIOD)[:, None] + COVER).ravel()
                places.append(at[at < len(runs)])
                hashes.append(runs[places[-1]])
            yield _places(batch, hashes, places)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, places = [], []
            for octets, anchored, twin in zip(text_bytes(batch["text"]), batch["places"], batch["twin"]):
                runs = run_hashes(word_hashes(octets), passage_words)
                starts = (_own(anchored, twin)[:, None] - np.arange(PERIOD)).ravel()
                near = np.zeros(len(runs), bool)
                near[starts[(starts >= 0) & (starts < len(runs))]] = True
                places.append(np.flatnonzero(near))
                hashes.append(runs[places[-1]])
            yield _places(batch, hashes, places)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for octets, places, twin in zip(text_bytes(batch["text"]), batch["places"], batch["twin"]):
                begins = word_starts(octets)
                steps = np.zeros(len(begins) + 1, np.int64)
                starts = _own(places, twin)
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + passage_words, -1)
                keep = np.cumsum(steps)[:-1] == 0
                whole = octets.tobytes()
                if keep.all():
                    kept = b" ".join(whole.split())
                else:
                    inside = np.repeat(keep, np.diff(np.append(begins, len(octets))))
                    kept = b" ".join(octets[begins[0]:][inside].tobytes().split())
                rows.append((len(begins), int((~keep).sum()), kept))
            counts, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    anchored = _repeated(texts.mapInArrow(anchors, PLACES))
    repeated = _repeated(texts.join(anchored, "doc").mapInArrow(passages, PLACES))
    return texts.join(repeated, "doc", "left").mapInArrow(strip, "doc_id long, n_words long, n_removed long, kept string")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all documents keep once their repeated passages are gone."""
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
