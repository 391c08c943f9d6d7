"""Near duplicates by the Jaccard similarity of word shingles, found without loss.

1. Every document becomes a set of hashed shingles. Equal sets are joined first,
   and one document stands for all that share a set.
2. Similar sets have one of their rarest tokens in common; documents that share
   one meet in a block. Passages that many documents quote are not rare, so they
   bring documents together only where little else is in them.
3. Inside a block, the counts of tokens per group are points in an R-tree. Two
   sets share at most the sum of the smaller counts, and for a node of the tree
   the same sum over its greatest counts bounds all sets below it. Pairs that pass
   the bound are compared in full, unless they are known to be connected already.

A block too large for one task is divided. Documents that do not reach the block's
first document within their part are compared with all others, two parts at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.common import documents, run_hashes, stored, text_bytes, word_hashes
from casewatch.llm.components import components
from casewatch.session import ship_package

#: Tokens that the sets of one part of a block hold together, at most about 30 MB.
PART_TOKENS = 3_000_000
COUNT_GROUPS = 64
LEAF_SETS = 32


def shingle_set(octets: np.ndarray, words: int) -> np.ndarray:
    """The sorted distinct hashed shingles of a text; a text with fewer words is one shingle."""
    hashes = word_hashes(octets, fold_case=True)
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def counted_percent(percent: int) -> int:
    """The share of tokens that are ordered by how many documents have them: twice what two sets must compare."""
    return 2 * (100 - percent)


def meeting_tokens(tokens: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The tokens by which a set may meet others, and how many of them beyond the counted ones it needs.

    All tokens of all sets have one order: the counted tokens from rare to frequent, then the
    others by value. A set shares at least ``percent`` of its tokens with a similar one, so
    the first tokens of both, one more than may be missing, have a token in common.
    """
    if not len(tokens):
        return tokens.view(np.int64), 0
    values = tokens.view(np.int64)
    counted = values % 100 < counted_percent(percent)
    first = len(values) - -(-percent * len(values) // 100) + 1
    spare = first - int(counted.sum())
    return np.concatenate([values[counted], values[~counted][:max(spare, 0)]]), spare


def token_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: its set's size, a hash of the set, and the tokens by which it may meet others.

    Of equal sets that lie together only the first lists its tokens, so large groups of copies
    stay small before anything is shuffled.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(octets, words) for octets in text_bytes(part["text"])]
                contents = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                tokens, spare = map(list, zip(*(meeting_tokens(s, percent) for s in sets)))
                seen = set()
                for i, content in enumerate(contents):
                    if content in seen:
                        tokens[i] = tokens[i][:0]
                    seen.add(content)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(map(len, sets), pa.int64()),
                    pa.array(contents, pa.binary()), pa.array(spare, pa.int64()),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int32),
                                             np.concatenate(tokens))], ["doc_id", "n_shingles", "content", "spare", "tokens"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, content binary, spare long, tokens array<long>")


def meetings(described: DataFrame, same: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all documents with one of their rarest tokens in common.

    ``same`` has one row per distinct set. Tokens that only one set has are left out early;
    they are most of all tokens, and only their number matters. The tokens are dealt once,
    for counting them and for picking out the shared ones.
    """
    sets = same.select(F.xxhash64("content").alias("set"), "first", "spare")
    tokens = described.select(F.xxhash64("content").alias("set"), F.explode("tokens").alias("token")).repartition("token")
    shared = (tokens.groupBy("token").agg(F.count("*").alias("often"), F.min("set").alias("low"), F.max("set").alias("high"))
              .where("low <> high").select("token", "often"))
    late = F.pmod("token", F.lit(100)) >= counted_percent(percent)
    ordered = (tokens.join(shared, "token")
               .groupBy("set").agg(F.sort_array(F.collect_set(F.struct(
                   late.alias("late"), F.when(late, 0).otherwise(F.col("often")).alias("often"), "token"))).alias("found")))
    wanted = F.col("spare") + F.size(F.filter("found", lambda t: ~t["late"]))
    rarest = stored(ordered.join(sets, "set").where(wanted > 0).select(
        F.col("first").alias("a"), F.explode(F.slice("found", F.lit(1), wanted.cast("int"))["token"]).alias("token")), "rare-tokens")
    hosts = rarest.groupBy("token").agg(F.min("a").alias("b"))
    return rarest.join(hosts, "token").where("a <> b").select("a", "b").distinct()


def count_vectors(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens of each set fall in each of the hashed groups."""
    return np.stack([np.bincount((s >> np.uint64(20)).astype(np.int64) % COUNT_GROUPS, minlength=COUNT_GROUPS) for s in sets])


def local_roots(ids: np.ndarray, sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> np.ndarray:
    """For each set, the smallest id that it reaches by links among ``sets``.

    With ``sides``, only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    counts = count_vectors(sets)
    # Leaves of neighbouring sizes; each node keeps the greatest counts and the sizes below it.
    order = np.lexsort((*counts[:, :3].T, sizes))
    leaves = [order[i:i + LEAF_SETS] for i in range(0, len(order), LEAF_SETS)]
    tops = np.stack([counts[leaf].max(axis=0) for leaf in leaves])
    least, most = (np.array([f(sizes[leaf]) for leaf in leaves]) for f in (np.min, np.max))
    roots = np.arange(len(sets))
    for a in range(len(sets)):
        # 100 * shared >= percent * (|a| + |b| - shared), so shared is at least:
        needed = -(-percent * (sizes[a] + sizes) // (100 + percent))
        near = (100 * least <= sizes[a] * 10_000 // percent) & (100 * most >= percent * sizes[a])
        near &= np.minimum(tops, counts[a]).sum(axis=1) >= -(-percent * (sizes[a] + least) // (100 + percent))
        for leaf in np.flatnonzero(near):
            others = leaves[leaf][(leaves[leaf] > a) & (roots[leaves[leaf]] != roots[a])]
            if sides is not None:
                others = others[sides[others] != sides[a]]
            others = others[np.minimum(counts[others], counts[a]).sum(axis=1) >= needed[others]]
            for b in others:
                if roots[a] != roots[b] and np.intersect1d(sets[a], sets[b], assume_unique=True).size >= needed[b]:
                    low, high = sorted((roots[a], roots[b]))
                    roots[roots == high] = low
    smallest = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(smallest, roots, ids)
    return smallest[roots]


def _parts_linked(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of every row to the smallest id it reaches within its block's part.

    Where ``side`` has two values in a part, only rows of different sides are compared.
    """

    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        texts = table["text"].combine_chunks()
        sets = [shingle_set(octets, words) for octets in text_bytes(texts)]
        sides = table["side"].to_numpy()
        roots = local_roots(ids, sets, percent, sides if (sides != sides[0]).any() else None)
        return pa.table({"a": ids, "b": roots, "block": table["block"], "part": table["part"]})

    return (members.groupBy("block", "part")
            .applyInArrow(link, "a long, b long, block long, part long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, part_tokens: int = PART_TOKENS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.

    Documents are linked when their sets of ``words``-word shingles, lower-cased in
    A-Z, have a Jaccard similarity of ``percent`` or more; ``component_id`` is the
    smallest id reachable by links. Texts without words, null ones included, are linked with
    nothing. A row without an id has no component (null). Rows that share an id
    count as one node with several texts.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(token_sets(docs, words, percent), "token-sets")
    same = described.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first"), F.min("spare").alias("spare"))
    blocks = components(meetings(described, same, percent))
    blocks = blocks.union(blocks.select(F.col("root").alias("node"), "root").distinct())
    sizes = described.select(F.col("doc_id").alias("node"), "n_shingles").groupBy("node").agg(F.sum("n_shingles").alias("n"))
    sized = blocks.join(sizes, "node")
    parts = sized.groupBy("root").agg(F.ceil(F.sum("n") / part_tokens).cast("int").alias("parts"))
    placed = stored(sized.join(parts, "root").select(
        "node", "n", F.col("root").alias("block"), "parts", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")), "blocks")
    texts = docs.join(placed, F.col("doc_id") == F.col("node")).withColumn("side", F.lit(0))
    divided = placed.where("parts > 1")
    if divided.isEmpty():
        links = stored(_parts_linked(texts, words, percent).select("a", "b"), "links")
        reached = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    else:
        links = _linked_across_parts(texts, divided, words, percent, part_tokens)
        reached = components(links)
    roots = same.join(reached, F.col("first") == F.col("node"), "left").select(
        "content", F.coalesce("root", "first").alias("component"))
    return described.join(roots, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def _linked_across_parts(texts: DataFrame, divided: DataFrame, words: int, percent: int, part_tokens: int) -> DataFrame:
    """Links inside the parts of blocks and between them.

    The block's first document is in every part. Documents that reach it are connected
    whatever their part; the others are loose. Both kinds are then divided anew, and each part
    of loose documents meets itself and every other part, so no task holds more than two.
    """
    first = F.col("doc_id") == F.col("block")
    inside = texts.withColumn("part", F.explode(F.when(first, F.sequence(F.lit(0), F.col("parts") - 1).cast("array<long>"))
                                                .otherwise(F.array("part"))))
    links = stored(_parts_linked(inside, words, percent), "links")
    loose = links.where("b <> block").select(F.col("a").alias("node"), F.lit(True).alias("loose")).distinct()
    kinds = stored(divided.select("node", "n", "block").join(loose, "node", "left").withColumn("loose", F.coalesce("loose", F.lit(False))), "kinds")
    parts = lambda n: F.coalesce(F.ceil(F.sum(n) / part_tokens), F.lit(0))
    numbers = kinds.groupBy("block").agg(parts(F.when(F.col("loose"), F.col("n"))).alias("loose_parts"),
                                         parts(F.when(~F.col("loose"), F.col("n"))).alias("other_parts")).where("loose_parts > 0")
    total, spread = F.col("loose_parts") + F.col("other_parts"), F.xxhash64("node", F.lit(1))
    # Parts of loose documents have the first numbers.
    sides = kinds.join(numbers, "block").select(
        "node", "block", total.alias("total"), F.when(F.col("loose"), F.pmod(spread, F.col("loose_parts")))
        .otherwise(F.col("loose_parts") + F.pmod(spread, F.col("other_parts"))).alias("side"),
        F.when(F.col("loose"), total).otherwise(F.col("loose_parts")).alias("meets"))
    pairs = (texts.select("doc_id", "text").join(sides, F.col("doc_id") == F.col("node"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("meets") - 1)))
             .withColumn("part", F.least("side", "other") * F.col("total") + F.greatest("side", "other")))
    return links.select("a", "b").union(_parts_linked(pairs, words, percent).select("a", "b"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, with all their columns; rows without an id stay."""
    rest = (near_duplicates(docs, words, percent).where("component_id <> doc_id")
            .select(F.col("doc_id").alias("_goes")))
    return docs.join(rest, F.col("doc_id") == F.col("_goes"), "left_anti")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90% or more of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), words=3, percent=90)
