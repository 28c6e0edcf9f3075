"""Operator numbers for operators that reports give by name only, despite other spellings.

Names are compared by their runs of three characters.  Two names that share
most of these must share one of the rarest of either, so only names that meet
in a rare run are compared, never all pairs (prefix filtering).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasekit.operators.reports import capture_operators, operator_directory
from leasekit.session import cut_lineage


def compared(name: str) -> Column:
    """A name in capitals, without anything but letters and digits."""
    return F.regexp_replace(F.upper(name), r"[^\p{L}\p{N}]", "")


def pieces(text: Column) -> Column:
    """The distinct runs of three characters, or the whole text if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def similar_texts(left: DataFrame, right: DataFrame, min_similarity: float) -> DataFrame:
    """``left, right, similarity`` of all texts that share enough of their pieces.

    Both tables have one column ``text`` of distinct, non-empty texts.
    """
    sides = left.withColumn("side", F.lit(0)).unionByName(right.withColumn("side", F.lit(1)))
    runs = sides.withColumn("piece", F.explode(pieces(F.col("text"))))
    common = runs.groupBy("piece").agg(F.count("*").alias("n"))
    sets = cut_lineage(runs.join(common, "piece").groupBy("side", "text")
                       .agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("p")).select("side", "text", "p.piece"))
    # Two sets with this similarity share more pieces than either has after its first ones.
    first = F.size("piece") - F.ceil(F.size("piece") * min_similarity - 1e-9).cast("int") + 1
    keys = sets.withColumn("key", F.explode(F.slice("piece", 1, first)))

    def of(side: int, name: str) -> DataFrame:
        return keys.filter(F.col("side") == side).select("key", F.col("text").alias(name), F.col("piece").alias(f"{name}_set"))

    a, b = F.size("left_set"), F.size("right_set")
    shared = F.size(F.array_intersect("left_set", "right_set"))
    near = (of(0, "left").join(of(1, "right"), "key").filter((F.least(a, b) + 1e-9 >= F.greatest(a, b) * min_similarity))
            .select("left", "right", (shared / (a + b - shared)).alias("similarity")))
    return near.filter(F.col("similarity") >= min_similarity).distinct()


def operators_by_name(captures: DataFrame, metadata: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``link_operator_names`` of all reports; they are parsed once, into a narrow table that is written out."""
    carried = cut_lineage(capture_operators(captures).select("capture_id", "lease_key", "operator", "operator_no"))
    return link_operator_names(carried, operator_directory(captures, metadata, carried), min_similarity)


def link_operator_names(carried: DataFrame, directory: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Operators without a number with every number whose names are similar enough.

    ``carried`` has the ``operator, operator_no`` that reports give, and
    ``directory`` one row per ``operator_no`` with all its ``names``.
    ``matched_name`` is the number's most similar name, of equal ones the first
    in text order.  Case, spaces and punctuation don't matter; names without
    letters and digits fit nothing.  Both lists of names are written out for
    the uses that follow.
    """
    unnumbered = cut_lineage(carried.filter("operator IS NOT NULL AND operator_no IS NULL").select("operator").distinct()
                             .withColumn("left", compared("operator")))
    numbered = cut_lineage(directory.select("operator_no", F.explode("names").alias("name")).withColumn("right", compared("name")))
    texts = [side.select(F.col(c).alias("text")).filter("text != ''").distinct() for side, c in ((unnumbered, "left"), (numbered, "right"))]
    best = F.min(F.struct((-F.col("similarity")).alias("far"), "name")).alias("best")
    return (unnumbered.join(similar_texts(*texts, min_similarity), "left").join(numbered, "right")
            .groupBy("operator", "operator_no").agg(best)
            .select("operator", "operator_no", F.col("best.name").alias("matched_name"), (-F.col("best.far")).alias("similarity")))
