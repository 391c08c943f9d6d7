"""Language identification with a small convolutional network over bytes.

The network embeds bytes, slides filters of several widths over a window of fixed
length, keeps each filter's greatest response and maps those to languages by a
softmax. It is trained in numpy on a bounded sample of labelled texts and applied
to all windows of every text; a text's language is the one with the greatest mean
probability over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.common import documents, text_bytes
from casewatch.session import ship_package

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
DIMENSIONS = 6
#: Labelled texts per language that the network learns from, at most about this many.
TEXTS_PER_LANGUAGE = 1000
WINDOWS_AT_ONCE = 512
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    languages: list[str]
    weights: dict[str, np.ndarray]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """A row of language probabilities for each window of bytes."""
        pooled = np.concatenate([_respond(self.weights, windows, w)[0] for w in WIDTHS], axis=1)
        return _softmax(pooled @ self.weights["out"] + self.weights["bias"])

    def classify(self, octets: np.ndarray) -> tuple[np.ndarray, float]:
        """The mean probabilities over a text's windows, each counted by its bytes, and the mean of each window's highest."""
        padded = np.zeros(-(-max(len(octets), 1) // WINDOW) * WINDOW, np.uint8)
        padded[:len(octets)] = octets
        windows, total, highest = padded.reshape(-1, WINDOW), 0, 0.0
        filled = np.minimum(WINDOW, len(octets) - WINDOW * np.arange(len(windows)))
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            found = self.probabilities(windows[at:at + WINDOWS_AT_ONCE])
            total = total + filled[at:at + WINDOWS_AT_ONCE] @ found
            highest += float(filled[at:at + WINDOWS_AT_ONCE] @ found.max(axis=1))
        return total / max(len(octets), 1), highest / max(len(octets), 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _respond(weights: dict, windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each filter's greatest response, where it was, and the patches it saw."""
    embedded = weights["bytes"][windows]
    patches = sliding_window_view(embedded, width, axis=1).reshape(len(windows), WINDOW - width + 1, -1)
    responses = patches @ weights[f"filters{width}"]
    return np.maximum(responses.max(axis=1), 0), responses, patches


def train(texts: list[bytes], labels: list[str], steps: int = 1500, batch: int = 64, seed: int = 5) -> ByteNetwork:
    """Fit the network by Adam on random windows of ``texts``, short ones included."""
    rng, languages = np.random.default_rng(seed), sorted({label for text, label in zip(texts, labels) if text})
    shape = {f"filters{w}": (DIMENSIONS * w, FILTERS) for w in WIDTHS}
    shape |= {"bytes": (256, DIMENSIONS), "out": (FILTERS * len(WIDTHS), len(languages)), "bias": (len(languages),)}
    weights = {k: (rng.normal(size=s) * (0 if k == "bias" else 1 / np.sqrt(s[0] if k != "bytes" else 4))).astype(np.float32)
               for k, s in shape.items()}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    by_language = [[t for t, own in zip(texts, labels) if own == language and t] for language in languages]
    if len(languages) < 2:
        return ByteNetwork(languages, weights)
    for step in range(1, steps + 1):
        truth = rng.integers(len(by_language), size=batch)
        windows = np.zeros((batch, WINDOW), np.uint8)
        for row, language in enumerate(truth):
            text = by_language[language][rng.integers(len(by_language[language]))]
            length = WINDOW if rng.random() < 0.6 else int(rng.integers(8, WINDOW))
            start = int(rng.integers(max(len(text) - length, 0) + 1))
            part = np.frombuffer(text[start:start + length], np.uint8)
            windows[row, :len(part)] = part
        seen = {w: _respond(weights, windows, w) for w in WIDTHS}
        pooled = np.concatenate([seen[w][0] for w in WIDTHS], axis=1)
        error = _softmax(pooled @ weights["out"] + weights["bias"])
        error[np.arange(batch), truth] -= 1
        error /= batch
        slopes = {"out": pooled.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(weights["bytes"])}
        back = (error @ weights["out"].T) * (pooled > 0)
        for k, width in enumerate(WIDTHS):
            _, responses, patches = seen[width]
            own, best = back[:, k * FILTERS:(k + 1) * FILTERS], responses.argmax(axis=1)
            chosen = patches[np.arange(batch)[:, None], best]
            slopes[f"filters{width}"] = np.einsum("bf,bfp->pf", own, chosen)
            into = (own[:, :, None] * weights[f"filters{width}"].T).reshape(batch, FILTERS, DIMENSIONS, width)
            for shift in range(width):
                np.add.at(slopes["bytes"], windows[np.arange(batch)[:, None], best + shift], into[..., shift])
        rate = 0.01 * (1 - step / (steps + 1))
        for k, slope in slopes.items():
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            weights[k] -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(languages, weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def learn_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork:
    """A network trained on about ``texts_per_language`` labelled texts of each language of ``docs``."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("lang").cast("string").alias("lang"), "text", "doc_id")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    ticket = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(texts_per_language / count)).otherwise(share)
    # A stretch of 2,000 characters at a place of its own from each sampled text.
    start = (ticket * 7919 % 1 * F.greatest(F.length("text") - 2000, F.lit(0))).cast("int") + 1
    rows = (labelled.where(ticket <= share).select("lang", F.substring("text", start, F.lit(2000)).alias("text"), "doc_id")
            .limit(4 * texts_per_language * max(len(counts), 1)).collect())
    rows.sort(key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"], r["text"]))
    return train([r["text"].encode() for r in rows], [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, network: ByteNetwork, keep_from: float | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole of ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0. With ``keep_from``, the
    two columns are left out, and only texts stay whose windows are, on average, in some
    language with that probability or more; a text in several languages so stays as well.
    A network without languages cannot judge, so then every text with a letter stays.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(network)
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index("text")]
    lettered = docs.toDF(*names).withColumn("lettered", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            best, scores, sure = [], [], []
            for octets, known in zip(text_bytes(batch[text]), batch["lettered"].to_pylist()):
                means, highest = network.classify(octets) if known and network.languages else (None, float(known))
                best.append(UNKNOWN if means is None else network.languages[int(means.argmax())])
                scores.append(0.0 if means is None else min(1.0, float(means.max())))
                sure.append(highest)
            columns = [batch[n] for n in names]
            if keep_from is None:
                yield pa.RecordBatch.from_arrays([*columns, pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                                 [*names, "lang_pred", "score"])
            else:
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array([s >= keep_from for s in sure], pa.bool_()))

    own = docs.toDF(*names).schema
    if keep_from is None:
        own = own.add("lang_pred", "string").add("score", "double")
        return lettered.mapInArrow(predict, own).toDF(*docs.columns, "lang_pred", "score")
    return lettered.mapInArrow(predict, own).toDF(*docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = documents(spark, tables_dir)
    found = predict_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
