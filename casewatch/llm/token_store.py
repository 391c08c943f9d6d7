"""A store of token ids with constant-time access by document key.

The store is a Parquet table of shards. A shard holds consecutive documents in
key order: their ids as one raw payload, and a minimal perfect hash index from
key to place. A fingerprint per entry tells whether a looked-up key is in the
shard; the key stored beside the ids settles the rare chance match.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.llm.common import documents, mix
from casewatch.llm.tokens import WORDS_WITH_BLANKS, encoder, tokenizer_file
from casewatch.session import scratch_path, ship_package

#: A shard is closed once its payload has this many bytes; one longer document fills its own.
SHARD_BYTES = 8 << 20
TEXTS_AT_ONCE = 200
SHARDS = ("part int, shard int, n_tokens long, first_key long, last_key long, keys binary, repeats binary, "
          "levels binary, bits binary, counts binary, fingerprints binary, places binary, bounds binary, width int, payload binary")


def entry_hashes(keys: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """A 64-bit hash per entry: its key, and its number among documents that share the key."""
    return mix(mix(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
               + repeats.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _cell(hashes: np.ndarray, level: int, cells: int) -> np.ndarray:
    return mix(hashes + np.uint64((level + 1) * 0xA0761D6478BD642F % 2**64)) % np.uint64(cells)


def build_index(hashes: np.ndarray) -> dict[str, np.ndarray]:
    """A minimal perfect hash of distinct ``hashes`` onto 0 to n - 1, and what is stored there.

    On each level the hashes that have a cell to themselves set its bit; the others
    go on to the next level. An entry's number is the count of bits before its own;
    ``counts`` has that number for every 64th bit, so a look-up reads only one word of them.
    """
    left, levels, bits = hashes, [], []
    while len(left):
        cells = 2 * len(left)
        cell = _cell(left, len(levels), cells)
        alone = np.bincount(cell.astype(np.int64), minlength=cells) == 1
        levels.append(cells)
        bits.append(alone)
        left = left[~alone[cell]]
    cells = np.concatenate([*bits, np.zeros(-sum(levels) % 64, bool)])
    packed = np.packbits(cells)
    until = np.cumsum(np.bitwise_count(packed.view(">u8")), dtype=np.int64)
    index = {"levels": np.array(levels, "<i8"), "bits": packed, "counts": np.concatenate([[0], until[:-1]])[:len(until)].astype("<u4")}
    slots = find_slots(index, hashes)
    index["fingerprints"] = np.empty(len(hashes), "<u2")
    index["fingerprints"][slots] = hashes >> np.uint64(48)
    index["places"] = np.empty(len(hashes), "<u4")
    index["places"][slots] = np.arange(len(hashes))
    return index


def find_slots(index: dict[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Each hash's number in the index, -1 where no level has it."""
    words = index["bits"].view(">u8")
    slots, open_, start = np.full(len(hashes), -1), np.arange(len(hashes)), 0
    for level, cells in enumerate(index["levels"]):
        at = start + _cell(hashes[open_], level, int(cells)).astype(np.int64)
        # The bits of the word up to the cell's own, which comes last.
        upto = words[at >> 6].astype(np.uint64) >> (63 - (at & 63)).astype(np.uint64)
        own = (upto & np.uint64(1)).astype(bool)
        slots[open_[own]] = index["counts"][at[own] >> 6].astype(np.int64) + np.bitwise_count(upto[own]) - 1
        open_, start = open_[~own], start + int(cells)
    return slots


def find_places(index: dict[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Each hash's place in the payload's order, -1 where its fingerprint is not found."""
    if not len(index["places"]):
        return np.full(len(hashes), -1)
    slots = find_slots(index, hashes)
    found = (slots >= 0) & (index["fingerprints"][slots] == (hashes >> np.uint64(48)))
    return np.where(found, index["places"][slots].astype(np.int64), -1)


def stored_index(shard: dict[str, bytes]) -> dict[str, np.ndarray]:
    """The index of a row of the store."""
    kinds = {"levels": "<i8", "bits": "u1", "counts": "<u4", "fingerprints": "<u2", "places": "<u4"}
    return {name: np.frombuffer(shard[name], kind) for name, kind in kinds.items()}


def _shard(part: int, number: int, keys: list[int | None], ids: list[bytes]) -> dict:
    names = np.array([0 if k is None else k for k in keys], "<i8")
    # A null key is an entry too: it counts from far above any number of repeats.
    repeats = np.zeros(len(keys), "<i8")
    seen: dict[int | None, int] = {}
    for at, key in enumerate(keys):
        repeats[at] = seen.get(key, 0) + (1 << 40) * (key is None)
        seen[key] = seen.get(key, 0) + 1
    index = build_index(entry_hashes(names, repeats))
    whole = np.frombuffer(b"".join(ids), "<u4")
    narrow = not len(whole) or int(whole.max()) < 1 << 16
    bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype("<i8")
    known = [k for k in keys if k is not None]
    return {"part": part, "shard": number, "n_tokens": len(whole), "first_key": min(known, default=None),
            "last_key": max(known, default=None), "keys": names.tobytes(), "repeats": repeats.tobytes(),
            "levels": index["levels"].tobytes(), "bits": index["bits"].tobytes(), "counts": index["counts"].tobytes(),
            "fingerprints": index["fingerprints"].tobytes(), "places": index["places"].tobytes(),
            "bounds": bounds.tobytes(), "width": 2 if narrow else 4,
            "payload": whole.astype("<u2" if narrow else "<u4").tobytes()}


def write_store(docs: DataFrame, tokenizer: str, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the store to ``path``.

    Every document ends with id 0; a null text counts as empty. Documents without a
    key come first; documents that share a key are kept apart by their order.
    """
    schema = SHARDS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        kinds = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                           ("first_key", pa.int64()), ("last_key", pa.int64()),
                           *((n, pa.binary()) for n in ("keys", "repeats", "levels", "bits", "counts", "fingerprints", "places",
                                                       "bounds")),
                           ("width", pa.int32()), ("payload", pa.binary())])
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                for key, found in zip(rows["doc_id"].to_pylist(),
                                      encoder(tokenizer, WORDS_WITH_BLANKS).encode(rows["text"].to_pylist())):
                    keys.append(key)
                    ids.append(found)
                    size += len(found) // 2
                    if size >= shard_bytes:
                        yield pa.RecordBatch.from_pylist([_shard(part, number, keys, ids)], kinds)
                        number, keys, ids, size = number + 1, [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(part, number, keys, ids)], kinds)

    ship_package(docs.sparkSession)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    Each document's ids are fetched by its key through the shard's index.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each task that wrote the store.
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    starts = (sizes.join(parts, "part").withColumn("shard_start", F.col("part_start") - F.col("n_tokens") + F.sum("n_tokens")
              .over(Window.partitionBy("part").orderBy("shard"))).select("part", "shard", "shard_start"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch[name][row].as_py() for name in batch.schema.names}
                keys, repeats = np.frombuffer(one["keys"], "<i8"), np.frombuffer(one["repeats"], "<i8")
                index = stored_index(one)
                places = find_places(index, entry_hashes(keys, repeats))
                bounds = np.frombuffer(one["bounds"], "<i8")
                payload = np.frombuffer(one["payload"], f"<u{one['width']}")
                sums = [zlib.crc32(payload[bounds[p]:bounds[p + 1]].astype("<u4").tobytes()) for p in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=repeats >= 1 << 40), pa.array(np.full(len(keys), one["part"], np.int32)),
                     pa.array(np.full(len(keys), one["shard"], np.int32)), pa.array(bounds[places]),
                     pa.array(bounds[places + 1] - bounds[places]), pa.array(sums, pa.int64())],
                    ["doc_id", "part", "shard", "at", "n_tokens", "ids_crc32"])

    ship_package(spark)
    found = shards.mapInArrow(fetch, "doc_id long, part int, shard int, at long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def fetch_tokens(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The token ids of the given documents (``doc_id``, ``ids``); keys that are not stored give no row.

    Documents that share a key give a row each.
    Spark reads only shards whose key range can hold one of the keys.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    wanted = np.array(sorted(set(keys)), "<i8")
    near = F.lit(False)
    for key in wanted.tolist():
        near = near | (F.lit(key).between(F.col("first_key"), F.col("last_key")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch.to_pylist():
                index = stored_index(one)
                inside = wanted[(wanted >= one["first_key"]) & (wanted <= one["last_key"])]
                stored_keys, stored_repeats = np.frombuffer(one["keys"], "<i8"), np.frombuffer(one["repeats"], "<i8")
                bounds, payload = np.frombuffer(one["bounds"], "<i8"), np.frombuffer(one["payload"], f"<u{one['width']}")
                hits, first, count = [], 0, 1
                while len(inside):
                    # Repeats are numbered without gaps; each pass looks up twice as many as the last.
                    names, repeats = np.repeat(inside, count), np.tile(np.arange(first, first + count), len(inside))
                    places = find_places(index, entry_hashes(names, repeats))
                    found = (places >= 0) & (stored_keys[places] == names) & (stored_repeats[places] == repeats)
                    hits += [(int(k), payload[bounds[p]:bounds[p + 1]].tolist()) for k, p in zip(names[found], places[found])]
                    inside = inside[found.reshape(-1, count)[:, -1]]
                    first, count = first + count, 2 * count
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in hits], pa.int64()),
                                                  pa.array([x for _, x in hits], pa.list_(pa.int32()))], ["doc_id", "ids"])

    ship_package(spark)
    return shards.where(near).mapInArrow(fetch, "doc_id long, ids array<int>")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token store and report what its files hold."""
    path = scratch_path(spark, "tokens")
    write_store(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), path)
    return read_store(spark, path)
