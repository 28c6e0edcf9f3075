"""Conversations with broken turn structure, audited and repaired at the least cost.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs.  Turns are aligned with that pattern of role initials,
``(s?(ua)+)?``, as two strings are in the Wagner-Fischer table: a turn is kept,
given another role or deleted, and an empty turn may be inserted.  The pattern
has a string of every even length, and one more with a system turn in front, so
the strings of all lengths share their ends and one table, filled from the end,
serves them all.  Only a band of it is filled: a cell off its diagonal needs as
many insertions or deletions, which can't cost more than a repair that is
already known (Ukkonen).  The repairs of all lengths with the least cost are
traced, and the first by name is taken.

Spark sorts and groups the turns.  A task holds one letter for each turn of a
conversation and the table's band over them, never a conversation's texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"
_NEVER = 1 << 40


def _known_repair(letters: str) -> int:
    """The cost of a plain repair: what must go is deleted, other turns are given the role of their place."""
    left = [c for c in letters if c != "x"]
    fixed = DELETE * (len(letters) - len(left)) + TRUNCATED * sum(c.isupper() for c in left)
    costs = [DELETE * len(letters)]
    for start in ((0, 1) if left and left[0] in "sS" else (0,)):
        turns = [c.lower() for c in left[start:]]
        wrong = sum(c != "ua"[i % 2] for i, c in enumerate(turns))
        missing = 2 if start and not turns else len(turns) % 2
        costs.append(fixed + REROLE * wrong + INSERT * missing)
    return min(costs)


def align(letters: str) -> tuple[int, str, list[str]]:
    """The cheapest repair of turns given as letters: its cost, its edits and what becomes of each turn.

    A letter is the initial of a turn's role, ``o`` for others, in upper case
    if the text is truncated; ``x`` must be deleted.  Edits read ``K`` keep,
    ``R`` rerole, ``D`` delete and ``I`` insert.  Each turn becomes a string
    of turns: ``k`` itself, ``U`` or ``A`` itself with that role, ``u`` or
    ``a`` an empty turn.
    """
    n, most = len(letters), _known_repair(letters)
    offsets = np.arange(-(most // DELETE), most // INSERT + 1)
    costs = np.where(offsets >= 0, INSERT * offsets, _NEVER)
    moves = np.empty((n, len(offsets)), np.uint8)
    # Repairs by cost: the turn that is kept as system turn, or -1, and the length of what follows.
    best, ends = most + 1, []

    def consider(system: int, costs: np.ndarray, left: int, before: int, least: int) -> None:
        nonlocal best, ends
        lengths = offsets + left
        fits = (lengths >= least) & (lengths % 2 == 0)
        if fits.any() and (cost := int(costs[fits].min()) + before) <= best:
            ends = (ends if cost == best else []) + [(system, int(k)) for k in lengths[fits & (costs + before == cost)]]
            best = cost

    for i in range(n - 1, -1, -1):
        letter, extra = letters[i].lower(), TRUNCATED * letters[i].isupper()
        if letter == "s":
            consider(i, costs, n - i - 1, DELETE * i + extra, 2)
        lengths = offsets + n - i
        same = np.where(lengths % 2 == 0, letter == "u", letter == "a")
        used = np.where((lengths > 0) & (letter != "x"), costs + extra + REROLE * ~same, _NEVER)
        deleted = np.where(lengths >= 0, np.append(costs[1:], _NEVER) + DELETE, _NEVER)
        # The best with any number of turns inserted before this one.
        costs = np.minimum.accumulate(np.minimum(used, deleted) - INSERT * offsets) + INSERT * offsets
        inserted = np.append(_NEVER, costs[:-1] + INSERT)
        moves[i] = np.select([deleted == costs, inserted == costs, same], [ord("D"), ord("I"), ord("K")], ord("R"))
    consider(-1, costs, n, 0, 0)

    def trace(system: int, length: int) -> str:
        edits = ["D" * system + "K"] if system >= 0 else []
        i = system + 1
        while i < n:
            move = chr(moves[i, length - (n - i) - offsets[0]])
            edits.append(move)
            i, length = i + (move != "I"), length - (move != "D")
        return "".join(edits) + "I" * length

    audit, system = min((trace(*end), end[0]) for end in ends)
    turns, new, length = [], "", len(audit) - audit.count("D") - (system >= 0)
    for edit in audit:
        role = "au"[length % 2 == 0]
        if edit == "I":
            new += role
        else:
            kept_system = edit == "K" and len(turns) == system
            turns.append("" if edit == "D" else new + ("k" if edit == "K" else role.upper()))
            new = "" if edit != "D" else new
            length += kept_system
        length -= edit != "D"
    turns[-1] += new
    return best, audit, turns


@lru_cache(1 << 16)
def _align_short(letters: str) -> tuple[int, str, list[str]]:
    return align(letters)


def inspected_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with what is wrong: ``conv_id, turn, role, text, place, fault, illegal, letter``.

    ``place`` counts from 1 by turn number, nulls first, then role and text.
    ``fault`` is the first that holds of blank, duplicate (role and text seen
    earlier in the conversation) and truncated (the last character that isn't
    white space is none of ``.!?``).  ``illegal`` marks a role that can't
    follow the one before.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    known = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    bare, initial = F.rtrim("text", F.lit(BLANKS)), F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (known.withColumn("place", F.row_number().over(order))
            .withColumn("illegal", ~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au"))
            .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")))
            .withColumn("fault", F.when(bare == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated"))
            .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                        .when(F.col("fault").isNotNull(), F.upper(letter)).otherwise(letter)).drop("copy"))


def audited_conversations(inspected: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and what each turn becomes."""
    faults = ["blank", "duplicate", "truncated"]
    new_number = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("before"))
    numbered = inspected.withColumn("before", F.lag("turn").over(Window.partitionBy("conv_id").orderBy("place")))
    counted = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_number), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in faults], F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", "letter"))).alias("letters"))
    counted = counted.withColumn("letters", F.array_join("letters.letter", ""))

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_align_short if len(x) < 64 else align)(x) for x in batch["letters"].to_pylist()]
            costs, audits, turns = zip(*found) if found else ((), (), ())
            added = [pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(turns, pa.list_(pa.string()))]
            kept = batch.drop_columns(["letters"])
            yield pa.record_batch([*kept.columns, *added], [*kept.schema.names, "cost", "audit", "becomes"])

    kind = inspected.schema["conv_id"].dataType.simpleString()
    return counted.mapInArrow(repair, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, "
                                      "illegal long, cost long, audit string, becomes array<string>")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An audit of each conversation and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    The audit has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``: missing turn numbers, turns by first fault, roles that can't
    follow the one before, and the cheapest edits.  The repaired turns have
    ``conv_id, place, part, role, text``, ordered by ``place`` and ``part``.

    Null roles and texts count as one space, so such a text is blank.  Null
    turn numbers come first and leave no gap.  Rows without a conversation are
    left out; repeated rows are duplicates.  An empty table has no audits.
    """
    inspected = inspected_turns(turns)
    audits = audited_conversations(inspected)
    becomes = F.filter(F.split(F.get("becomes", F.col("place") - 1), ""), lambda c: c != "")
    parts = (inspected.select("conv_id", "place", "role", "text").join(audits.select("conv_id", "becomes"), "conv_id")
             .select("conv_id", "place", "role", "text", F.posexplode(becomes).alias("part", "as")))
    given = F.lower("as")
    role = F.when(given == "k", F.col("role"))
    for initial, name in ROLES.items():
        role = role.when(given == initial, name)
    repaired = parts.select("conv_id", "place", "part", role.alias("role"),
                            F.when(F.col("as").isin(*ROLES), "").otherwise(F.col("text")).alias("text"))
    return audits.drop("becomes"), repaired
