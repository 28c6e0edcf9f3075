"""Groups of near-duplicate documents by SimHash, found through vantage-point trees.

A text's fingerprint has 64 bits; two texts are linked if their fingerprints
differ in few of them.  To find all such pairs, distinct fingerprints are
spread over shards by vantage-point trees: a node holds a fingerprint and a
radius, and sends what lies within the radius to one side and the rest to the
other.  By the triangle inequality a linked pair can only be parted where the
nearer one lies close to the boundary, so such fingerprints go to both sides,
and every pair meets in some shard.

On all 64 bits nearly every fingerprint lies close to every boundary, since
distances to any point gather around 32.  The trees therefore measure distance
on a third of the bits each.  A pair that differs in four bits differs in at
most one bit of some third, so a boundary of one bit is enough in that tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasekit.operators.components import connected_components
from leasekit.session import cut_lineage

BITS = 64
SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: each bit is that of most shingle hashes.

    Words are runs without ASCII white space, with A-Z in lower case.  A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(stops[:-1] + 1).tolist()]
    stops = stops[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` of every document; the 64 bits are held in a signed long."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))],
                                  ["doc_id", "text_hash", "fingerprint"])

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(compute, "doc_id long, text_hash long, fingerprint long"))


class VantageTree:
    """A vantage-point tree over the bits of ``mask``, for pairs within ``reach`` bits there.

    The tree is built from a sample, down to ``depth`` levels; any fingerprint
    can then be sent through it.
    """

    def __init__(self, sample: np.ndarray, mask: int, reach: int, depth: int):
        self.mask, self.reach, self.leaves = np.uint64(mask), reach, 0
        self.root = self._build(sample, depth)

    def _distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask)

    def _build(self, points: np.ndarray, depth: int) -> tuple | int:
        if depth > 0 and len(points) > 1:
            distances = self._distances(points, points[0])
            radius = int(np.median(distances))
            near = distances <= radius
            if not near.all():
                return (points[0], radius, self._build(points[near], depth - 1), self._build(points[~near], depth - 1))
        self.leaves += 1
        return self.leaves - 1

    def shards(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of ``points`` and the leaves they belong to, one or more for each."""
        found, todo = [], [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if not isinstance(node, tuple):
                found.append((rows, np.full(len(rows), node)))
            elif len(rows):
                vantage, radius, near, far = node
                distances = self._distances(points[rows], vantage).astype(np.int16)
                todo += [(near, rows[distances <= radius]), (far, rows[distances > radius - self.reach])]
        return tuple(map(np.concatenate, zip(*found)))


def links_within(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all points of a shard which are connected within ``max_bits``.

    Each point with a neighbour is linked to one point of its group, so a dense
    group gives as many links as it has members, not all its pairs.
    """
    block = max(1, (1 << 20) // max(1, len(points)))
    alone = np.ones(len(points), bool)
    for i in range(0, len(points), block):
        near = np.bitwise_count(points[i:i + block, None] ^ points) <= max_bits
        alone[i:i + block] = near.sum(axis=1) < 2
    left, sources, targets = points[~alone], [], []
    while len(left):
        first, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            now, frontier = frontier[:block], frontier[block:]
            reached = (np.bitwise_count(now[:, None] ^ left) <= max_bits).any(axis=0)
            sources.append(left[reached])
            targets.append(np.full(reached.sum(), first))
            frontier, left = np.concatenate([frontier, left[reached]]), left[~reached]
    empty = np.empty(0, points.dtype)
    return np.concatenate([empty, *sources]), np.concatenate([empty, *targets])


def cut_shard(points: np.ndarray, mask: int, reach: int, most: int = 512) -> Iterator[np.ndarray]:
    """Parts of a shard of any size, so that all pairs within ``reach`` bits of ``mask`` meet in one of them.

    The shard is halved like the tree above it, at the vantage point and radius
    that leave the fewest pairs, until few points are left or so many lie close
    to every boundary that a cut saves nothing.
    """
    todo, bits = [points], np.uint64(mask)
    while todo:
        part = todo.pop()
        cuts = []
        for vantage in part[::-(-len(part) // 8)] if len(part) > most else ():
            distances = np.bitwise_count((part ^ vantage) & bits).astype(np.int16)
            up_to = np.cumsum(np.bincount(distances, minlength=BITS + 1))  # points within each radius
            beyond = len(part) - np.concatenate([np.zeros(reach, np.int64), up_to])[:BITS + 1]
            pairs = up_to ** 2 + beyond ** 2
            radius = int(np.argmin(pairs))
            cuts.append((int(pairs[radius]), radius, distances))
        fewest, radius, distances = min(cuts, key=lambda cut: cut[0], default=(0, 0, None))
        if distances is None or fewest > 0.9 * len(part) ** 2:
            yield part
        else:
            todo += [part[distances <= radius], part[distances > radius - reach]]


def near_links(distinct: DataFrame, max_bits: int, bands: int = 3, shard_size: int = 1_000,
               sample_size: int = 1 << 16) -> DataFrame:
    """``a, b``: links between distinct ``fingerprint`` values that connect all pairs within ``max_bits``.

    The upper levels of the trees are built from up to ``sample_size`` fingerprints,
    taken by hash; every fingerprint goes through them, and each shard is cut
    further where it is searched.  ``bands`` parts of the bits have a
    tree each.  Pairs differ in at most ``max_bits // bands`` bits of one part.
    """
    sample = np.array([r[0] for r in distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint")
                       .limit(sample_size).collect()], np.int64).view(np.uint64)
    depth = min(math.ceil(math.log2(max(1, distinct.count() / shard_size))), int(math.log2(sample_size)) - 2)
    edges = [BITS * i // bands for i in range(bands + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    trees = [VantageTree(sample, mask, max_bits // bands, depth) for mask in masks]

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy()
            for number, tree in enumerate(trees):
                rows, leaves = tree.shards(points.view(np.uint64))
                yield pa.record_batch([pa.array(leaves * len(trees) + number), pa.array(points[rows])],
                                      ["shard", "fingerprint"])

    def search(shard: pa.Table) -> pa.Table:
        points = np.unique(shard["fingerprint"].to_numpy()).view(np.uint64)
        parts = cut_shard(points, masks[shard["shard"][0].as_py() % len(masks)], max_bits // bands)
        found = [links_within(part, max_bits) for part in parts]
        return pa.table([np.concatenate(x).view(np.int64) for x in zip(*found)], ["a", "b"])

    return (distinct.select("fingerprint").mapInArrow(route, "shard long, fingerprint long")
            .groupBy("shard").applyInArrow(search, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and a component is named by its smallest ``doc_id`` (``component`` tells
    those of different texts with one id apart).  Null and empty texts
    have fingerprint 0 and are linked like any other.  An empty table gives an
    empty result; other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    groups = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = cut_lineage(distinct.join(groups, "fingerprint", "left")
                        .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = cut_lineage(named.groupBy("component").agg(F.min("first_doc").alias("component_id")))
    ids = cut_lineage(named.join(smallest, "component").select("fingerprint", "component", "component_id"))
    return prints.join(ids, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, at most four differing bits."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return (near_duplicate_groups(docs, shingle_words=4, max_bits=4)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``; all columns stay.

    Of different texts that share an id, each counts for itself, and of equal
    rows one stays.  Rows without an id belong to no group that could name
    them, and all stay.
    """
    groups = near_duplicate_groups(docs.filter("doc_id IS NOT NULL"), shingle_words, max_bits)
    first = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*")
    named, here = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")), ["doc_id", "text_hash"]
    kept = named.join(first, here, "left_semi").dropDuplicates(here).select("row.*")
    return kept.union(docs.filter("doc_id IS NULL"))
