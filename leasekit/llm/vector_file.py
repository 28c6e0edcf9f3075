"""Exact top-k search by inner product over a vector-approximation file.

Each vector is kept twice in its block: as one small cell number per component,
and exactly.  A scan of the cells bounds every inner product from both sides.
For each query, exact vectors are then read in the order of their bounds, best
first, until no unread vector can reach the k-th result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 256
BLOCK_VECTORS = 4_096
BLOCK_QUERIES = 512
_BLOCK = "ids binary, vectors binary, size int"


def _blocks(vectors: DataFrame, scale: int, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors, all of one length, each component as floor(scale * x)."""

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            lengths = np.asarray(lists.value_lengths())
            values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64)
            starts, ids = np.cumsum(lengths) - lengths, batch.column("vec_id").to_numpy()
            for length in np.unique(lengths[lengths > 0]):
                rows = np.flatnonzero(lengths == length)
                for part in (rows[i:i + size] for i in range(0, len(rows), size)):
                    exact = values[starts[part][:, None] + np.arange(length)]
                    yield pa.record_batch([pa.array([ids[part].tobytes()], pa.binary()),
                                           pa.array([exact.tobytes()], pa.binary()),
                                           pa.array([length], pa.int32())], ["ids", "vectors", "size"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(finite)
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(fill, _BLOCK))


class Cells:
    """The approximation of a block: ``CELLS`` equal cells over the range of its components."""

    def __init__(self, exact: np.ndarray):
        self.low = int(exact.min())
        self.width = (int(exact.max()) - self.low) // CELLS + 1
        self.codes = ((exact - self.low) // self.width).astype(np.uint8)

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and vector, a value that their inner product doesn't exceed."""
        queries = queries.astype(np.float64)
        corner = queries @ self.codes.T.astype(np.float64) * self.width
        slack = (self.width - 1) * np.maximum(queries, 0).sum(axis=1) + self.low * queries.sum(axis=1)
        bounds = corner + slack[:, None]
        return bounds + np.abs(bounds) * 1e-12


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, exact: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's best ``k`` vectors of a block: query id, vector ids and scores; ties to the smaller id."""
    bounds = Cells(exact).upper_bounds(queries)
    for query_id, query, bound in zip(query_ids, queries, bounds):
        bound[ids == query_id] = -np.inf
        order = np.argsort(-bound, kind="stable")[:np.count_nonzero(bound > -np.inf)]
        scores, read = np.empty(0, np.int64), 0
        while read < len(order):
            if read >= k and np.partition(scores, -k)[-k] > bound[order[read]]:
                break
            step = order[read:read + max(2 * k, read)]
            scores, read = np.concatenate([scores, exact[step] @ query]), read + len(step)
        best = np.lexsort([ids[order[:read]], -scores])[:k]
        yield query_id, ids[order[:read]][best], scores[best]


def top_products(vectors: DataFrame, queries: DataFrame, k: int, scale: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest inner product for each query.

    Both tables hold ``vec_id, embedding``.  Components count as
    ``floor(scale * x)``.  A query isn't compared with rows of its own id, nor
    with vectors of another length; fewer than ``k`` others give fewer rows.
    Null vectors, and those with null or non-finite components, take no part.
    Every block of queries meets every block of vectors, and each meeting
    returns ``k`` rows for a query.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked, ids = (np.frombuffer(row[name], np.int64) for name in ("asked", "ids"))
                wanted, exact = (np.frombuffer(row[name], np.int64).reshape(-1, row["size"])
                                 for name in ("wanted", "vectors"))
                found = [(np.full(len(i), q), i, s) for q, i, s in search_block(asked, wanted, ids, exact, k)]
                yield pa.record_batch([np.concatenate(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    asked = _blocks(queries, scale, BLOCK_QUERIES).select(F.col("ids").alias("asked"), F.col("vectors").alias("wanted"),
                                                          F.col("size").alias("length"))
    pairs = _blocks(vectors, scale, BLOCK_VECTORS).crossJoin(asked).filter("size = length").drop("length")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10, scale=1024)
