"""Approximate nearest neighbours through learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and that
graph is cut into parts of equal size with few links between them.  A small
classifier then learns from a vector alone how its neighbours spread over the
parts.  It puts every vector of the table into its most probable part, and
sends a query to as many parts as it takes to hold most of the probability.
All vectors there are compared exactly.

Parts may grow very unequal when many vectors are alike, so each is searched in
groups of limited size: its vectors and its queries are both cut, and every
group of queries meets every group of vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasekit.session import cut_lineage

# Vectors that the parts are learned from, at most; every vector is indexed and searched.
SAMPLE = 8_192
LEVELS = 5
# A sampled part has so many points at least; smaller tables have fewer parts.
PART_POINTS = 64
NEIGHBOURS = 10
HIDDEN = 128
GROUP_VECTORS, GROUP_QUERIES = 16_384, 1_024


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other points of each point, as row numbers."""
    squares = (points ** 2).sum(axis=1)
    near = []
    for start in range(0, len(points), 256):
        rows = np.arange(start, min(start + 256, len(points)))
        distances = squares - 2 * points[rows] @ points.T
        distances[np.arange(len(rows)), rows] = np.inf
        near.append(np.argpartition(distances, k - 1, axis=1)[:, :k])
    return np.concatenate(near)


def _halves(near: np.ndarray, nodes: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """True for one half of ``nodes``, chosen so that few links of the graph cross.

    Values are averaged over neighbours until linked nodes have similar ones;
    the nodes are parted at the median, and then changed in pairs as long as
    that saves links.
    """
    place = np.full(len(near), -1)
    place[nodes] = np.arange(len(nodes))
    targets = place[near[nodes]]
    source, slot = np.nonzero(targets >= 0)
    target = targets[source, slot]
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    degree = np.bincount(source, minlength=len(nodes)) + 1.0
    values = draw.normal(size=len(nodes))
    for _ in range(60):
        values = (values + np.bincount(source, values[target], len(nodes))) / degree
        values -= (values * degree).sum() / degree.sum()
        values /= np.abs(values).max() or 1.0
    upper = np.zeros(len(nodes), bool)
    upper[np.argsort(values, kind="stable")[len(nodes) // 2:]] = True
    for _ in range(20):
        crossing = upper[source] != upper[target]
        gain = np.bincount(source, np.where(crossing, 1.0, -1.0), len(nodes))
        up, down = (np.flatnonzero(side)[np.argsort(-gain[side], kind="stable")] for side in (upper, ~upper))
        pairs = min(len(up), len(down))
        swaps = np.count_nonzero(gain[up[:pairs]] + gain[down[:pairs]] > 2)
        if not swaps:
            break
        trial = upper.copy()
        trial[up[:(swaps + 1) // 2]], trial[down[:(swaps + 1) // 2]] = False, True
        if np.count_nonzero(trial[source] != trial[target]) >= np.count_nonzero(crossing):
            break
        upper = trial
    return upper


def balanced_parts(near: np.ndarray, levels: int, seed: int = 1) -> np.ndarray:
    """A part from 0 to ``2 ** levels - 1`` for each node of a neighbour graph; sizes differ by one at most a level."""
    draw, parts = np.random.default_rng(seed), np.zeros(len(near), np.int64)
    for _ in range(levels):
        cut = parts * 2
        for part in np.unique(parts):
            nodes = np.flatnonzero(parts == part)
            cut[nodes] += _halves(near, nodes, draw)
        parts = cut
    return parts


@dataclass
class Router:
    """A classifier with one hidden layer: the parts in which a vector's neighbours probably lie."""

    hidden: np.ndarray
    output: np.ndarray
    scale: float

    def _inner(self, points: np.ndarray) -> np.ndarray:
        return np.maximum(_with_one(points * self.scale) @ self.hidden, 0)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        scores = _with_one(self._inner(points)) @ self.output
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _with_one(points: np.ndarray) -> np.ndarray:
    return np.hstack([points, np.ones((len(points), 1))])


def fit_router(points: np.ndarray, levels: int, rounds: int = 40, seed: int = 1) -> Router:
    """Part the neighbour graph of ``points`` and learn to tell the parts of a point's neighbours."""
    draw = np.random.default_rng(seed)
    near = neighbour_graph(points, min(NEIGHBOURS, len(points) - 1))
    parts = balanced_parts(near, levels, seed)
    wanted = np.zeros((len(points), 1 << levels))
    for column in (parts, *parts[near].T):
        np.add.at(wanted, (np.arange(len(points)), column), 1 / (near.shape[1] + 1))
    size = points.shape[1]
    router = Router(draw.normal(size=(size + 1, HIDDEN)) * np.sqrt(2 / size), np.zeros((HIDDEN + 1, 1 << levels)),
                    float(np.sqrt(size / max((points ** 2).sum(axis=1).mean(), 1e-300))))
    layers = [router.hidden, router.output]
    means, spreads, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(rounds):
        order = draw.permutation(len(points))
        for rows in np.array_split(order, max(1, len(points) // 256)):
            inner = router._inner(points[rows])
            error = (router.probabilities(points[rows]) - wanted[rows]) / len(rows)
            back = (error @ router.output[:-1].T) * (inner > 0)
            slopes = [_with_one(points[rows] * router.scale).T @ back, _with_one(inner).T @ error]
            step += 1
            for weights, slope, mean, spread in zip(layers, slopes, means, spreads):
                mean += 0.1 * (slope - mean)
                spread += 0.001 * (slope ** 2 - spread)
                weights -= 0.003 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return router


def _matrix(lists: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that isn't null, empty or zero and has finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def learn_parts(vectors: DataFrame) -> Router | None:
    """A router fitted on up to ``SAMPLE`` distinct vectors, taken by hash; None if one part is enough.

    It covers the most common length in the sample.
    """
    rows = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    lengths = np.array([len(x) for x in rows["embedding"]], np.int64)
    if not len(lengths):
        return None
    size = np.bincount(lengths).argmax()
    points = np.unique(_matrix(rows["embedding"].filter(pa.array(lengths == size)), size), axis=0)
    levels = min(LEVELS, int(np.log2(max(1, len(points) // PART_POINTS))))
    return fit_router(points, levels) if levels else None


def with_parts(vectors: DataFrame, asked: Column, router: Router | None, share: float) -> DataFrame:
    """``row, vec_id, embedding, part, probes``: each vector's part, and for those ``asked`` the parts to search.

    These are the most probable ones that hold ``share`` of the probability
    together.  Vectors of a length that the router doesn't know have a part of
    their own for each length.
    """
    known = router.hidden.shape[0] - 1 if router else -1

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch["embedding"].value_lengths())
            wanted, parts = np.asarray(batch["asked"]), -lengths.astype(np.int32)
            probes = [[int(part)] if ask else [] for part, ask in zip(parts, wanted)]
            rows = np.flatnonzero(lengths == known)
            if len(rows):
                chances = router.probabilities(_matrix(batch["embedding"].take(pa.array(rows)), known))
                order = np.argsort(-chances, axis=1, kind="stable")
                parts[rows] = order[:, 0]
                before = np.cumsum(np.take_along_axis(chances, order, 1), axis=1)
                for i in np.flatnonzero(wanted[rows]):
                    probes[rows[i]] = order[i, :1 + np.count_nonzero(before[i, :-1] < share)].tolist()
            yield pa.record_batch([batch["row"], batch["vec_id"], batch["embedding"], pa.array(parts, pa.int32()),
                                   pa.array(probes, pa.list_(pa.int32()))], ["row", "vec_id", "embedding", "part", "probes"])

    rows = vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding",
                          F.coalesce(asked, F.lit(False)).alias("asked"))
    kind = vectors.schema["embedding"].dataType.simpleString()
    return rows.mapInArrow(route, f"row long, vec_id long, embedding {kind}, part int, probes array<int>")


def nearest_of_group(points: np.ndarray, ids: np.ndarray, rows: np.ndarray, query: np.ndarray, own: int,
                     k: int, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` points nearest to a query, without its own row; ties to the smaller id.

    A product with all points finds those that may be among them, and their
    distances are then taken from the differences.
    """
    rough = squares - 2 * (points @ query)
    rough[rows == own] = np.inf
    limit = np.partition(rough, k - 1)[k - 1] if k < len(rough) else np.inf
    near = np.flatnonzero((rough <= limit + 1e-9 * (squares.max() + query @ query)) & (rows != own))
    distances = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
    best = np.lexsort([ids[near], distances])[:k]
    return ids[near][best], distances[best]


def nearest_vectors(vectors: DataFrame, asked: Column, k: int, share: float = 0.97) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` nearest other rows of every row for which ``asked`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns may serve
    ``asked`` and are ignored otherwise.  ``score`` is the Euclidean distance
    in double precision, and ties go to the smaller ``vec_id``.  A vector is
    compared with those of its own length.  Rows that share an id are rows of
    their own: each is asked, found and left out for itself alone.  Null, empty
    and zero vectors and those with null or non-finite components take no part.
    A higher ``share`` finds more of the true neighbours and compares more.
    """
    usable = usable_vectors(vectors)
    index = cut_lineage(with_parts(usable, asked, learn_parts(usable), share))
    queries = index.filter(F.size("probes") > 0).withColumn("part", F.explode("probes"))
    # One row for each part, so both tables of sizes are small whatever the vectors are.
    sizes = index.groupBy("part").agg(F.ceil(F.count("*") / GROUP_VECTORS).cast("int").alias("vector_groups"))
    loads = queries.groupBy("part").agg(F.ceil(F.count("*") / GROUP_QUERIES).cast("int").alias("query_groups"))
    cuts = cut_lineage(sizes.join(loads, "part"))
    groups = cuts.agg(F.sum(F.col("vector_groups") * F.col("query_groups"))).first()[0] or 1

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one group of its kind, and copied to all groups of the other kind."""
        return (rows.join(F.broadcast(cuts), "part").withColumn(own, F.pmod(F.xxhash64("row"), F.col(f"{own}_groups")))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_groups") - 1)))
                # New names, since both sides come from one table.
                .select(*[F.col(c).cast("long").alias(c) for c in ("part", "vector", "query", "row", "vec_id")],
                        F.col("embedding").alias("embedding"))
                .repartition(min(groups, 10_000), "part", "vector", "query").groupBy("part", "vector", "query"))

    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        results = []
        if found.num_rows and wanted.num_rows:
            size = len(found["embedding"][0])
            points, asked_points = _matrix(found["embedding"], size), _matrix(wanted["embedding"], size)
            ids, rows, squares = found["vec_id"].to_numpy(), found["row"].to_numpy(), (points ** 2).sum(axis=1)
            for row, query_id, query in zip(wanted["row"].to_pylist(), wanted["vec_id"].to_pylist(), asked_points):
                near, distances = nearest_of_group(points, ids, rows, query, row, k, squares)
                results.append((np.full(len(near), row), np.full(len(near), query_id), near, distances))
        columns = [np.concatenate(c) for c in zip(*results)] or [np.empty(0, np.int64)] * 3 + [np.empty(0)]
        return pa.table(columns, ["row", "query_id", "vec_id", "score"])

    best = Window.partitionBy("row").orderBy("score", "vec_id")
    return (dealt(index, "vector", "query").cogroup(dealt(queries, "query", "vector"))
            .applyInArrow(search, "row long, query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_of_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the ten nearest others of every hundredth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0, k=10)
