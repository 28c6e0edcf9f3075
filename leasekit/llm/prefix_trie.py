"""The trie of conversations that begin alike, with what sharing their beginnings saves.

Each distinct beginning of a conversation is a node; below the root, a node adds
one turn to its parent.  Conversations are sorted by their turns and cut into
shards of neighbouring ones.  A shard numbers its distinct turns and puts its
conversations into a ternary search tree over these numbers: a node has a lower
and a higher sibling, and a way down to the turns that follow it.  Middle
conversations go in first, so siblings stay balanced though the input is sorted.

Since shards hold neighbours, only beginnings of a shard's first and last
conversation can occur in others.  All other nodes are complete; these few are
merged in order, along one open path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leasekit.session import bounded_broadcast, cut_lineage

# Rows of a shard, and neighbouring ids whose equal conversations are joined before they are sorted.
SHARD_ROWS, ID_BLOCK = 8_192, 4_096

_PLACE = pa.struct([("shard", pa.int32()), ("parent_edge", pa.int32()), ("parent_depth", pa.int32())])
_SUMS = [("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
         ("saved_tokens", pa.int64()), ("ends", pa.binary())]
_SHARD = pa.schema([("shard", pa.int32()), ("edge", pa.int32()), ("depth", pa.int32()), ("turn", pa.binary()), ("bytes", pa.int64()),
                    ("parent_edge", pa.int32()), ("parent_conv_id", pa.int64()), *_SUMS])
_MERGED = pa.schema([("depth", pa.int32()), ("parent_conv_id", pa.int64()), *_SUMS, ("places", pa.list_(_PLACE))])


class Trie:
    """Conversations as rows of turns in a ternary search tree; node 0 is the root."""

    def __init__(self):
        self.turn, self.low, self.high, self.down = [-1], [0], [0], [0]
        self.parent, self.depth, self.size = [-1], [0], [0]
        self.first, self.members, self.children, self.leaves, self.saved, self.ends = [None], [0], [0], [0], [0], [None]

    def _new(self, turn: int, parent: int, size: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.size, size), (self.first, None), (self.members, 0),
                              (self.children, 0), (self.leaves, 0), (self.saved, 0), (self.ends, None)):
            column.append(value)
        return len(self.turn) - 1

    def path(self, turns: list[int], sizes: list[int]) -> list[int]:
        """The nodes of a conversation from the root on; missing ones are added."""
        nodes = [0]
        for turn, size in zip(turns, sizes):
            side, at, node = self.down, nodes[-1], self.down[nodes[-1]]
            while node and self.turn[node] != turn:
                side, at = (self.low if turn < self.turn[node] else self.high), node
                node = side[node]
            if not node:
                node = side[at] = self._new(turn, nodes[-1], size)
            nodes.append(node)
        return nodes

    def add(self, node: int, first: int | None, members: int, leaves: int = 0, saved: int = 0, children: int = 0) -> None:
        if first is not None:
            self.first[node] = first if self.first[node] is None else min(first, self.first[node])
        self.members[node] += members
        self.leaves[node] += leaves
        self.saved[node] += saved
        self.children[node] += children

    def close(self, node: int) -> None:
        """Complete a node whose children are all closed, and count it for its parent."""
        self.leaves[node] = self.leaves[node] or 1
        self.saved[node] += (self.members[node] - 1) * self.size[node]
        if node:
            self.add(self.parent[node], self.first[node], self.members[node], self.leaves[node], self.saved[node], 1)


def _middles_first(count: int) -> Iterator[int]:
    """0 to ``count - 1``, each range's middle before its halves."""
    ranges = [(0, count)]
    for start, stop in ranges:
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, stop)]


def _distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``turns, sizes, first, members, ends`` of each distinct conversation; equal ones come one after the other."""
    now = None
    for batch in batches:
        for row in batch.to_pylist():
            if now and now[0] == row["turns"]:
                now[2], now[3] = min(now[2], row["first"]), now[3] + row["members"]
                now[4].update(b"," + row["ids"].encode())
            else:
                if now:
                    yield (*now[:4], now[4].digest())
                now = [row["turns"], row["sizes"], row["first"], row["members"], hashlib.sha256(row["ids"].encode())]
    if now:
        yield (*now[:4], now[4].digest())


def _shard_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard.  Those on an edge, its first (0) or last (1) path, leave out what other such nodes hold."""
    rows = list(_distinct(batches))
    if not rows:
        return
    shard, trie = TaskContext.get().partitionId(), Trie()
    names = sorted({turn for row in rows for turn in row[0]})
    numbers = {turn: i for i, turn in enumerate(names)}
    for i in _middles_first(len(rows)):
        turns, sizes, first, members, ends = rows[i]
        node = trie.path([numbers[t] for t in turns], sizes)[-1]
        trie.add(node, first, members)
        trie.ends[node] = ends
    edges = [trie.path([numbers[t] for t in rows[i][0]], rows[i][1]) for i in (0, -1)]
    edge_of = {node: edge for edge in (1, 0) for node in edges[edge]}
    inner = [node for node in range(1, len(trie.turn)) if node not in edge_of]
    for node in reversed(inner):  # children come after their parents
        trie.close(node)

    def row(node: int, edge: int | None, counts: bool = True) -> tuple:
        parent, turn = trie.parent[node], names[trie.turn[node]] if edge is not None and node else None
        outer = edge_of.get(parent) if edge is None else None
        sums = (trie.first[node], trie.members[node], trie.children[node], trie.leaves[node], trie.saved[node], trie.ends[node])
        return (shard, edge, trie.depth[node], turn, trie.size[node], outer,
                trie.first[parent] if edge is None and outer is None else None, *(sums if counts else (None, 0, 0, 0, 0, None)))

    found = [row(node, edge, edge_of[node] == edge) for edge in (0, 1) for node in edges[edge]]
    found += [row(node, None) for node in inner]
    yield from _batches(found, _SHARD)


def _merge_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the edges of all shards, which come in order, and complete their nodes."""
    trie, names, places, open_path = Trie(), [None], [[]], [0]
    for batch in batches:
        for row in batch.to_pylist():
            depth = row["depth"]
            if depth and (depth >= len(open_path) or names[open_path[depth]] != row["turn"]):
                open_path[depth:] = [trie._new(0, open_path[depth - 1], row["bytes"])]
                names.append(row["turn"])
                places.append([])
            node = open_path[depth]
            trie.add(node, row["conv_id"], row["n_convs"], row["n_leaves"], row["saved_tokens"], row["n_children"])
            trie.ends[node] = row["ends"] or trie.ends[node]
            places[node].append({"shard": row["shard"], "parent_edge": row["edge"], "parent_depth": depth})
    if places[0]:
        for node in reversed(range(len(names))):
            trie.close(node)
        yield from _batches([(trie.depth[i], trie.first[trie.parent[i]] if i else None, trie.first[i], trie.members[i],
                              trie.children[i], trie.leaves[i], trie.saved[i], trie.ends[i], places[i])
                             for i in range(len(names))], _MERGED)


def _batches(rows: list[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), size):
        columns = zip(*rows[start:start + size])
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, schema.types)], schema=schema)


def coded_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``turns, sizes, first, members, ids``: conversations by the digests of their turns, equal ones joined.

    Members of one conversation are first joined within blocks of ids, so a
    conversation that very many share comes from many tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    whole = (turns.filter("conv_id IS NOT NULL").select("conv_id", turn.alias("t"))
             .unionByName(conversations.filter("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")))
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    return (whole.groupBy(F.col("t.digest").alias("turns"), F.col("t.bytes").alias("sizes"), block)
            .agg(F.min("conv_id").alias("first"), F.count("*").alias("members"),
                 F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``, in the order of ``turn``
    (nulls first, equal numbers by digest), and ``conversations`` every
    ``conv_id``, also those without turns; other columns are ignored.  Null
    roles and texts count as empty, and rows without a conversation are left
    out.  Without conversations there are no rows.

    Of a node, ``conv_id`` is the smallest member, ``depth`` its number of
    turns, ``parent_conv_id`` its parent's smallest member, and ``n_convs``,
    ``n_children`` and ``n_leaves`` count members, children and childless nodes
    below or at it.  ``saved_tokens`` sums the bytes of last texts that members
    after the first need not repeat, over the node and all below it.
    ``ends_sha256`` digests the ids, in order and joined by commas, of the
    members that end there.
    """
    coded = cut_lineage(coded_conversations(turns, conversations))
    shards = coded.repartitionByRange(max(1, -(-coded.count() // SHARD_ROWS)), "turns").sortWithinPartitions("turns", "block")
    nodes = cut_lineage(shards.drop("block").mapInArrow(_shard_nodes, from_arrow_schema(_SHARD)))
    # Two paths for each shard, however many conversations there are.
    edges = nodes.filter("edge IS NOT NULL").coalesce(1).sortWithinPartitions("shard", "edge", "depth")
    merged = cut_lineage(edges.mapInArrow(_merge_edges, from_arrow_schema(_MERGED)))
    places = merged.select(F.col("conv_id").alias("outer_conv_id"), F.explode("places").alias("p")).select("outer_conv_id", "p.*")
    inner = (nodes.filter("edge IS NULL").withColumn("parent_depth", F.col("depth") - 1)
             .join(bounded_broadcast(places), ["shard", "parent_edge", "parent_depth"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "outer_conv_id")))
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return inner.select(*columns).union(merged.select(*columns))
