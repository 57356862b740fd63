"""Exact top-k search by inner product with ball trees.

Every Arrow batch of vectors is a shard with a ball tree of its own.  A node's vectors
lie within a radius of its centre, which bounds their inner product with a query.
Nodes are visited from the highest bound and left out for the queries whose k-th
score so far is above it.  The k-th scores start from the other queries, which are
rows too, and are shared by all shards of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostra.sources.tables import read

EXACT = float(1 << 52)


def _scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Whole-number inner products; those beyond 64 bits are cut to the nearest such number."""
    if len(q) and len(x) and np.abs(q).max() * np.abs(x).max() * q.shape[1] < EXACT:
        return (q @ x.T).astype(np.int64)
    whole = lambda m: np.array([[int(v) for v in row] for row in m.tolist()], object).reshape(m.shape)
    return np.clip(whole(q) @ whole(x).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


class BallTree:
    """Rows of ``x`` in an order where each node is a stretch."""

    def __init__(self, x: np.ndarray, leaf: int = 256):
        self.order = np.arange(len(x))
        self.nodes: list[tuple[np.ndarray, float, int, int, tuple[int, ...]]] = []
        self._build(x, 0, len(x), leaf)

    def _build(self, x: np.ndarray, a: int, b: int, leaf: int) -> int:
        own = x[self.order[a:b]]
        centre = own.mean(axis=0)
        far = np.linalg.norm(own - centre, axis=1)
        children: tuple[int, ...] = ()
        if b - a > leaf and far.max() > 0:
            one = own[far.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            self.order[a:b] = self.order[a:b][np.argsort(own @ (other - one), kind="stable")]
            middle = (a + b) // 2
            children = self._build(x, a, middle, leaf), self._build(x, middle, b, leaf)
        self.nodes.append((centre, float(far.max()), a, b, children))
        return len(self.nodes) - 1


class Best:
    """The k best rows of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, q: np.ndarray, k: int):
        self.ids, self.q, self.k = ids, q, k
        self.length = np.linalg.norm(q, axis=1)
        self.found = np.empty((3, 0), np.int64)
        self.floor = np.full(len(q), np.iinfo(np.int64).min)
        some = slice(0, 1000)
        if len(ids[some]) > k:
            s = _scores(q, q[some])
            s[ids[:, None] == ids[some]] = np.iinfo(np.int64).min
            self.floor = np.sort(s, axis=1)[:, -k]

    def add(self, rows: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        s = _scores(self.q[rows], x)
        r, c = np.nonzero((s >= self.floor[rows][:, None]) & (self.ids[rows][:, None] != ids))
        self.found = np.concatenate([self.found, [rows[r], s[r, c], ids[c]]], axis=1)
        row, score, ids = found = self.found[:, np.lexsort((self.found[2], ~self.found[1], self.found[0]))]
        first = np.searchsorted(row, np.arange(len(self.q)))
        nth = np.arange(len(row)) - first[row]
        self.found = found[:, nth < self.k]
        last = nth == self.k - 1
        self.floor[row[last]] = np.maximum(self.floor[row[last]], score[last])

    def search(self, ids: np.ndarray, x: np.ndarray) -> None:
        tree = BallTree(x)

        def bound(node: int, rows: np.ndarray) -> np.ndarray:
            centre, radius, *_ = tree.nodes[node]
            high = self.q[rows] @ centre + self.length[rows] * radius
            return high + np.abs(high) * 1e-9 + self.length[rows] * np.linalg.norm(centre) * 1e-9 + 1

        waiting = [(len(tree.nodes) - 1, np.arange(len(self.q)))]
        while waiting:
            node, rows = waiting.pop()
            rows = rows[bound(node, rows) >= self.floor[rows]]
            _, _, a, b, children = tree.nodes[node]
            if not len(rows):
                continue
            if children:
                waiting += [(c, rows) for c in sorted(children, key=lambda c: bound(c, rows).mean())]
            else:
                self.add(rows, ids[tree.order[a:b]], x[tree.order[a:b]])


def _usable(vector: str) -> Column:
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))


def _grid(vectors: pa.Array, scale: float) -> np.ndarray:
    flat = np.asarray(vectors.flatten()).astype(np.float64)
    return np.floor(flat * scale).reshape(len(vectors), -1)


def _query_blocks(queries: DataFrame, rows: int) -> Iterator[list]:
    block: list = []
    for r in queries.toLocalIterator():
        if block and (len(block) == rows or len(r.vector) != len(block[0].vector)):
            yield block
            block = []
        block.append(r)
    if block:
        yield block


def top_k(vectors: DataFrame, queries: DataFrame, *, key: str = "vec_id", vector: str = "embedding", k: int = 10, scale: float = 1024.0,
          block_rows: int = 10_000) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``key`` and ``score`` of the ``k`` rows of ``vectors``
    with the highest inner product with each query; ties go to the smaller ``key``.

    Components are first turned into the whole numbers floor(scale * x), so scores are
    exact.  Queries must be rows of ``vectors`` as well; a row with the query's key is
    no answer.  Vectors that are null or empty or hold null or non-finite components,
    and rows without a key, take no part, nor do vectors of another length than the
    query's.  Repeated rows are each an answer; repeated queries count once.  Queries
    go to all tasks in blocks of ``block_rows``, each in a pass of its own.
    """
    spark = vectors.sparkSession
    usable = lambda df: df.where(_usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    schema = "query_id long, score long, id long"
    found = spark.createDataFrame([], schema)
    for block in _query_blocks(usable(queries).dropDuplicates(["id"]).orderBy(F.size("vector"), "id"), block_rows):
        width = len(block[0].vector)
        start = Best(np.array([r.id for r in block]), np.floor(np.array([r.vector for r in block]) * scale), k)
        shared = spark.sparkContext.broadcast(start)

        def search(batches, shared=shared):
            best = shared.value
            best.found, best.floor = np.empty((3, 0), np.int64), best.floor.copy()
            for batch in batches:
                if len(batch):
                    best.search(np.asarray(batch.column(0)), _grid(batch.column(1), scale))
            row, score, ids = best.found
            yield pa.RecordBatch.from_arrays([pa.array(best.ids[row]), pa.array(score), pa.array(ids)], names=["query_id", "score", "id"])

        found = found.union(usable(vectors).where(F.size("vector") == width).mapInArrow(search, schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def neighbours_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best rows for every hundredth vector."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
