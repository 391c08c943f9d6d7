"""Exact top-k search by inner product with cover trees over queries and data.

The top level is a list of centres chosen from a bounded sample. Every vector
belongs to its nearest centre, whose covering radius bounds how well any of its
vectors can score. A query first scores against the sample; centres that cannot
beat its kth score are left out. The rest is searched in blocks: each task builds a
cover tree over its vectors and one over its queries and visits only pairs of nodes
that can still improve the worst kth score of the queries below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.session import ship_package

SAMPLE = 2000
CENTRES = 32
#: Vectors and queries that meet in one task, at most.
VECTORS_AT_ONCE = 50_000
QUERIES_AT_ONCE = 5_000
LEAF = 256
SHRINK = 1.3


def whole_vectors(table: DataFrame, scale: float) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale`` and rounded down; unusable vectors are left out."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("embedding").isNotNull() & fine & (F.size("embedding") > 0) & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: x.cast("double") * scale).alias("vector")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow column as rows of whole numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)) if len(column) else np.empty((0, 1))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those beyond 64 bits stop at its limits."""
    most = (np.abs(a).max(initial=0) * np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def cover_tree(points: np.ndarray, members: np.ndarray | None = None) -> dict:
    """A tree of nodes with ``centre``, ``radius`` and either ``members`` or ``children``.

    A node's children cover it with balls of a radius smaller by ``SHRINK``, centred
    on points that no earlier child covers.
    """
    members = np.arange(len(points)) if members is None else members
    centre = points[members[0]]
    far = np.sqrt(((points[members] - centre) ** 2).sum(axis=1))
    node = {"centre": centre, "radius": float(far.max()), "members": members}
    if len(members) <= LEAF or node["radius"] == 0:
        return node
    children, left = [], members
    while len(left):
        near = np.sqrt(((points[left] - points[left[0]]) ** 2).sum(axis=1)) <= node["radius"] / SHRINK
        children.append(left[near])
        left = left[~near]
    # Children of a few points each are searched together, as one leaf would be.
    large = [c for c in children if len(c) > LEAF // 4]
    small = [c for c in children if len(c) <= LEAF // 4]
    node["children"] = [cover_tree(points, c) for c in large]
    for rest in np.array_split(np.concatenate(small), -(-sum(map(len, small)) // LEAF)) if small else ():
        spread = np.sqrt(((points[rest] - centre) ** 2).sum(axis=1))
        node["children"].append({"centre": centre, "radius": float(spread.max()), "members": rest})
    return node


def leaves(node: dict) -> Iterator[dict]:
    if "children" not in node:
        yield node
    for child in node.get("children", ()):
        yield from leaves(child)


def bound(a: dict, b: dict) -> float:
    """No inner product of a point of ``a`` with one of ``b`` is greater; allows for rounding."""
    norms = [float(np.sqrt((n["centre"] ** 2).sum())) for n in (a, b)]
    most = float(a["centre"] @ b["centre"]) + norms[0] * b["radius"] + norms[1] * a["radius"] + a["radius"] * b["radius"]
    return most + 1e-9 * (norms[0] + a["radius"]) * (norms[1] + b["radius"]) + 1


def best_of(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    first = np.searchsorted(rows, rows)
    return order[np.arange(len(rows)) - first < k]


def search(queries: np.ndarray, query_ids: np.ndarray, worst: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best k of ``data`` that reach its ``worst``: query row, id, score."""
    worst, tree = worst.copy(), cover_tree(data)
    found = [np.empty(0, np.int64)] * 3
    for group in leaves(cover_tree(queries)):
        rows = group["members"]
        held = [np.empty(0, np.int64)] * 3
        open_ = [tree]
        while open_:
            # The most promising node first, so that the worst kth score rises early.
            node = open_.pop(int(np.argmax([bound(group, n) for n in open_])))
            if bound(group, node) < worst[rows].min():
                continue
            if "children" in node:
                open_ += node["children"]
                continue
            scores = products(queries[rows], data[node["members"]])
            ids = data_ids[node["members"]]
            at, of = np.nonzero((scores >= worst[rows][:, None]) & (ids != query_ids[rows][:, None]))
            held = [np.concatenate(x) for x in zip(held, (rows[at], ids[of], scores[at, of]))]
            best = best_of(held[0], held[2], held[1], k)
            held = [x[best] for x in held]
            full = np.flatnonzero(np.bincount(held[0], minlength=len(queries)) >= k)
            last = np.searchsorted(held[0], full, "right") - 1
            worst[full] = np.maximum(worst[full], held[2][last])
        found = [np.concatenate(x) for x in zip(found, held)]
    return tuple(found)


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, itself left out.

    ``vectors`` comes from ``whole_vectors``; all have one length. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    result = "query_id long, rank int, vec_id long, score long"
    if not len(sample):
        return spark.createDataFrame([], result)
    known, known_ids = matrix(sample["vector"]), sample["vec_id"].to_numpy()
    centres = known[:1]
    gaps = ((known - centres[0]) ** 2).sum(axis=1)
    while len(centres) < CENTRES and gaps.max() > 0:
        centres = np.vstack([centres, known[gaps.argmax()]])
        gaps = np.minimum(gaps, ((known - centres[-1]) ** 2).sum(axis=1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["vector"])
            distances = np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
            node = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(node.astype(np.int32)),
                                              pa.array(np.sqrt(distances.min(axis=1, initial=np.inf)))], ["vec_id", "vector", "node", "distance"])

    placed = vectors.mapInArrow(assign, "vec_id long, vector array<double>, node int, distance double")
    nodes = {r["node"]: r for r in placed.groupBy("node").agg(
        F.max("distance").alias("radius"), F.ceil(F.count("*") / VECTORS_AT_ONCE).cast("int").alias("parts"),
        F.count(F.when(is_query, 1)).alias("queries")).collect()}
    blocks = max(1, -(-sum(r["queries"] for r in nodes.values()) // QUERIES_AT_ONCE))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = {n: {"centre": centres[n], "radius": r["radius"]} for n, r in nodes.items()}
        for batch in batches:
            points, ids = matrix(batch["vector"]), batch["vec_id"].to_numpy()
            rows, to, worst = [], [], []
            for at in range(len(points)):
                scores = products(points[at:at + 1], known)[0][known_ids != ids[at]]
                least = int(np.partition(scores, -k)[-k]) if len(scores) >= k else -2 ** 63
                own = {"centre": points[at], "radius": 0.0}
                near = [(n, p) for n, ball in balls.items() if bound(own, ball) >= least for p in range(nodes[n]["parts"])]
                rows += [at] * len(near)
                to += near
                worst += [least] * len(near)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows, pa.int64())), batch["vector"].take(pa.array(rows, pa.int64())),
                 pa.array(worst, pa.int64()), pa.array([n for n, _ in to], pa.int32()), pa.array([p for _, p in to], pa.int32())],
                ["vec_id", "vector", "worst", "node", "part"])

    queries = (vectors.where(is_query).mapInArrow(route, "vec_id long, vector array<double>, worst long, node int, part int")
               .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")))
    parts = F.create_map(*(F.lit(x) for n, r in nodes.items() for x in (n, r["parts"])))
    data = (placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts[F.col("node")]).cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).drop("distance"))

    def meet(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if len(asked) and len(given):
            found = search(matrix(asked["vector"]), asked["vec_id"].to_numpy(), asked["worst"].to_numpy().copy(),
                           matrix(given["vector"]), given["vec_id"].to_numpy(), k)
        ids = asked["vec_id"].to_numpy()
        return pa.table({"query_id": ids[found[0]] if len(ids) else found[0], "vec_id": found[1], "score": found[2]})

    keys = ("node", "part", "block")
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), scale=64.0)
    return top_k(vectors, F.col("vec_id") % 20 == 0, k=20)
