"""Helpers shared by the text operators: storing intermediate tables, reading
text out of Arrow batches, and hashing words with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casewatch.session import scratch_path

#: A word is a run of anything but space, tab, line breaks and form feeds.
WORD = r"[^\x20\x09-\x0D]+"
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read again.

    Later steps then start from files that every executor can read, so a lost
    executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copying; null gives none."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    octets = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    valid = np.asarray(column.is_valid())
    for at in range(len(column)):
        yield octets[bounds[at]:bounds[at + 1]] if valid[at] else octets[:0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a one-to-one scrambling)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse, modulo 2**64, as long as ever needed."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 2**64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, 2 * len(self.tables[0]), 1 << 12)
            for k, base in enumerate(self.bases):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                self.tables[k] = np.multiply.accumulate(steps)
        return self.tables[0][:n], self.tables[1][:n]


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C15)
_WORD_POWERS = _Powers(0xD6E8FEB86659FD93)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_VALUES[SEPARATORS] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


def word_starts(octets: np.ndarray) -> np.ndarray:
    inside = ~SEPARATORS[octets]
    inside[1:] &= SEPARATORS[octets[:-1]]
    return np.flatnonzero(inside)


def word_hashes(octets: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word of a text, in order; ``fold_case`` lower-cases A-Z."""
    starts = word_starts(octets)
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _BYTE_POWERS.upto(len(octets))
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[octets] * up
    return mix(np.add.reduceat(values, starts) * down[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, by the run's first word."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    up, down = _WORD_POWERS.upto(len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)])
    return mix((sums[length:] - sums[:-length]) * down[:len(words) - length + 1])
