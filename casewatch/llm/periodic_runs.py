"""Finding stretches of text that repeat the same few words over and over.

A run is a stretch of words that equals itself shifted by its period and that no word
beside it continues. All runs of a text come from its suffix array. The last two periods of
a run are a square, two equal halves of d words. The suffixes at its two halves share exactly
d words, so they part where the suffix array splits an interval of depth d. For each
split, the suffixes of the smaller side look up whether the suffix d words on or back
stands on the other side. Each square found is then moved to the left as far as its words go
on repeating, which gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.common import mix, text_bytes, word_hashes, word_starts
from casewatch.llm.suffixes import Suffixes, lower_neighbours
from casewatch.session import ship_package

LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Texts are searched together up to this many words; a longer text is searched alone.
WORDS_AT_ONCE = 300_000

RUN = "struct<start:long,length:long,period:long>"


def find_runs(owners: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in ``words``, by start, then period.

    ``owners`` numbers the text of each word, in ascending order; runs stay within a text.
    """
    none = np.empty(0, np.int64)
    if len(words) < LEAST_WORDS:
        return none, none, none
    suffixes = Suffixes(mix(words + mix(owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))))
    depths = suffixes.neighbours()
    splits = np.flatnonzero(depths > 0)
    before, after = lower_neighbours(depths, splits)
    left, right = splits - before, after - splits
    smaller_left = left <= right
    sizes = np.where(smaller_left, left, right)
    firsts = np.where(smaller_left, before, splits)
    # One row for each suffix of each smaller side.
    split = np.repeat(np.arange(len(splits)), sizes)
    place = np.arange(len(split)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + firsts[split]
    depth = depths[splits][split]
    other_from = np.where(smaller_left, splits, before)[split]
    other_to = np.where(smaller_left, after, splits)[split]
    suffix = suffixes.order[place]
    squares, periods = [], []
    for partner in (suffix + depth, suffix - depth):
        inside = (partner >= 0) & (partner < len(words))
        at = suffixes.places[np.where(inside, partner, 0)]
        found = inside & (at >= other_from) & (at < other_to)
        squares.append(np.minimum(suffix, partner)[found])
        periods.append(depth[found])
    square, period = np.concatenate(squares), np.concatenate(periods)
    more = suffixes.common_before(square, square + period)
    start, length = square - more, 2 * period + more
    enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[enough], length[enough], period[enough]
    # A stretch also repeats with every multiple of its period; the smallest counts.
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _searched_together(texts: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``WORDS_AT_ONCE`` words."""
    first, total = 0, 0
    for at, words in enumerate(texts):
        if total and total + len(words) > WORDS_AT_ONCE:
            yield first, at
            first, total = at, 0
        total += len(words)
    yield first, len(texts)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, its ``runs`` and the ``collapsed`` text.

    A run has at least four periods and six words; start and length count words, from 0.
    ``collapsed`` keeps the first period of every run and all words outside of runs,
    joined by one space. Null and empty texts have no words and no runs. Repeated
    rows and null ids pass through.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            octets = list(text_bytes(batch["text"]))
            texts = [word_hashes(o) for o in octets]
            counts, runs, collapsed = [], [], []
            for first, last in _searched_together(texts):
                sizes = [len(t) for t in texts[first:last]]
                bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
                owners = np.repeat(np.arange(len(sizes)), sizes)
                start, length, period = find_runs(owners, np.concatenate([*texts[first:last], np.empty(0, np.uint64)]))
                steps = np.zeros(bounds[-1] + 1, np.int64)
                np.add.at(steps, start + period, 1)
                np.add.at(steps, start + length, -1)
                keep = np.cumsum(steps)[:-1] == 0
                cuts = np.searchsorted(start, bounds)
                for k, whole in enumerate(octets[first:last]):
                    own = slice(cuts[k], cuts[k + 1])
                    counts.append(sizes[k])
                    runs.append([{"start": int(s - bounds[k]), "length": int(n), "period": int(p)}
                                 for s, n, p in zip(start[own], length[own], period[own])])
                    if runs[-1]:
                        begins = word_starts(whole)
                        inside = np.repeat(keep[bounds[k]:bounds[k + 1]], np.diff(np.append(begins, len(whole))))
                        whole = whole[begins[0]:][inside]
                    collapsed.append(b" ".join(whole.tobytes().split()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """The runs of every document in short: their number, the strongest one and checksums.

    The strongest run has the most periods (ties: the earliest, then the shortest period);
    a document without runs has nulls there. ``runs_sha256`` covers the lines
    ``start,length,period`` of all runs and ``collapsed_sha256`` the collapsed text.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    # Ratios of lengths to periods are compared as products of whole numbers.
    more = lambda a, b: (b.length * a.period > a.length * b.period)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
