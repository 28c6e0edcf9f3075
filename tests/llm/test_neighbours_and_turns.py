"""Learned partitions, turn repair and the conversation trie against brute force, on small rows.

All vectors and chat turns are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from leasekit.llm import learned_partitions, prefix_trie, turn_repair

TURNS = "conv_id long, turn long, role string, text string, place int, letter string, bytes int"


def _recall(spark, rows, asked, k=10):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, part string, row string").repartition(5)
    found = learned_partitions.nearest_vectors(table, F.col("vec_id").isin(asked), k).collect()
    usable = {i: np.array(v, np.float32).astype(float) for i, v, *_ in rows
              if v and None not in v and np.isfinite(v).all() and any(v)}
    hits = total = 0
    for query in asked:
        mine = sorted((r.rank, r.score, r.vec_id) for r in found if r.query_id == query)
        if query not in usable:
            assert not mine
            continue
        near = sorted((float(np.sqrt(((v - usable[query]) ** 2).sum())), i) for i, v in usable.items()
                      if i != query and len(v) == len(usable[query]))[:k]
        assert [r[0] for r in mine] == list(range(1, len(near) + 1)) and [r[1:] for r in mine] == sorted(r[1:] for r in mine)
        hits, total = hits + len({r[2] for r in mine} & {i for _, i in near}), total + len(near)
    return hits / total


def test_learned_partitions_find_the_neighbours(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.2 * draw.normal(size=16)).tolist(), "x", "y") for i in range(3000)]
    rows += [(5000 + i, [1.0] * 16, "x", "y") for i in range(400)]                     # one vector very often
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 3.0]]
    rows += [(9000 + i, v, None, None) for i, v in enumerate(odd)]
    monkeypatch.setattr(learned_partitions, "GROUP_VECTORS", 100)
    monkeypatch.setattr(learned_partitions, "GROUP_QUERIES", 3)
    assert _recall(spark, rows, [*range(0, 3000, 100), 5000, 5007, *range(9000, 9008)]) > 0.95


def test_few_vectors_are_compared_with_all(spark):
    assert _recall(spark, [(i, [float(i), 1.0], "x", "y") for i in range(5)], [0, 3]) == 1
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert learned_partitions.nearest_vectors(empty, F.lit(True), 10).count() == 0


def test_rows_that_share_an_id_are_found_for_themselves(spark):
    table = spark.createDataFrame([(1, [1.0]), (1, [2.0]), (2, [4.0])], "vec_id long, embedding array<double>")
    found = learned_partitions.nearest_vectors(table, F.col("vec_id") == 1, 10).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, 1.0), (1, 1, 1, 1.0), (1, 2, 2, 2.0), (1, 2, 2, 3.0)]


def test_parts_are_balanced_and_keep_neighbours_together():
    draw = np.random.default_rng(1)
    points = np.repeat(10 * np.eye(8), 60, axis=0) + draw.normal(size=(480, 8))
    near = learned_partitions.neighbour_graph(points, 10)
    parts = learned_partitions.balanced_parts(near, 3)
    assert np.bincount(parts).tolist() == [60] * 8
    assert (parts[near] == parts[:, None]).mean() > 0.9


def _cheapest(letters: str) -> tuple[int, str]:
    """Cost and edits of the best repair, by trying every sound conversation and every alignment."""
    best = (10 ** 6, "")
    for length in range(2 * len(letters) + 3):
        target = "s" * (length % 2) + "ua" * (length // 2)
        table = {(len(letters), len(target)): (0, "")}
        for i, j in itertools.product(range(len(letters), -1, -1), range(len(target), -1, -1)):
            moves = []
            if j < len(target) and target[j] != "s":
                moves.append((3, "I", i, j + 1))
            if i < len(letters):
                moves.append((4, "D", i + 1, j))
                late = 3 * letters[i].isupper()
                if j < len(target) and letters[i] != "x" and (letters[i].lower() == target[j] or target[j] != "s"):
                    same = letters[i].lower() == target[j]
                    moves.append((late + 3 * (not same), "RK"[same], i + 1, j + 1))
            found = [(cost + table[k, m][0], edit + table[k, m][1]) for cost, edit, k, m in moves if (k, m) in table]
            if found:
                table[i, j] = min(found)
        if length != 1:
            best = min(best, table.get((0, 0), best))
    return best


def test_alignments_have_the_least_cost_and_name():
    draw = random.Random(2)
    for _ in range(1500):
        letters = "".join(draw.choice("suaSUAoOx" if draw.random() < 0.5 else "ua") for _ in range(draw.randint(1, 7)))
        cost, audit, becomes = turn_repair.align(letters)
        assert (cost, audit) == _cheapest(letters)
        roles = "".join({"k": c.lower()}.get(turn, turn.lower()) for c, turns in zip(letters, becomes) for turn in turns)
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "tool", "Done!\n"), (1, 5, "assistant", "Bye."),
            (2, None, "user", None), (2, 5, None, "Why?"), (None, 0, "user", "lost."), (3, 0, "user", " \t")]
    table = spark.createDataFrame([(*r, 9, "z", 7) for r in rows], TURNS).repartition(3)
    audits, repaired = turn_repair.repair_conversations(table)
    assert {tuple(r) for r in audits.collect()} == {
        (1, 2, 0, 1, 1, 3, 10, "KKDRK"), (2, 0, 1, 0, 0, 1, 8, "DD"), (3, 0, 1, 0, 0, 0, 4, "D")}
    assert [(r.conv_id, r.role, r.text) for r in repaired.orderBy("conv_id", "place", "part").collect()] == [
        (1, "user", "Hello"), (1, "assistant", "Hi."), (1, "user", "Done!\n"), (1, "assistant", "Bye.")]
    audits, repaired = turn_repair.repair_conversations(table.filter("false"))
    assert audits.count() == repaired.count() == 0


@pytest.mark.parametrize("shard_rows", [2, 8_192])
def test_trie_of_shared_beginnings(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 3)
    said = {1: "ab", 2: "ab", 3: "abc", 4: "ax", 5: "", 7: "ab", 8: "é"}
    rows = [(c, i, "user", text) for c, texts in said.items() for i, text in enumerate(texts)] + [(None, 0, "user", "a")]
    table = spark.createDataFrame([(*r, 9, "z", 7) for r in rows], TURNS)
    ids = spark.createDataFrame([(c,) for c in [*said, None]], "conv_id long")
    found = prefix_trie.conversation_trie(table, ids).orderBy("depth", "conv_id").collect()
    assert [tuple(r)[:7] for r in found] == [
        (1, 0, None, 7, 2, 3, 7), (1, 1, 1, 5, 2, 2, 7), (8, 1, 1, 1, 0, 1, 0), (1, 2, 1, 4, 1, 1, 3), (4, 2, 1, 1, 0, 1, 0), (3, 3, 1, 1, 0, 1, 0)]
    ends = ["5", "", "8", "1,2,7", "4", "3"]
    digests = spark.createDataFrame([(i, e) for i, e in enumerate(ends)], "i int, e string").select("i", F.sha2("e", 256).alias("d"))
    assert [r.ends_sha256 for r in found] == [r.d for r in digests.orderBy("i").collect()]
    assert prefix_trie.conversation_trie(table.filter("false"), ids.filter("false")).count() == 0


def test_ternary_search_tree_stays_balanced():
    trie = prefix_trie.Trie()
    for i in prefix_trie._middles_first(1000):
        trie.path([i], [1])

    def height(node):
        return 1 + max(height(trie.low[node]), height(trie.high[node])) if node else 0

    assert height(trie.down[0]) == 10
