"""Consecutive 1-based positions over a global order, computed in parallel.

A window without a partition would pull every row into one task.  Instead
the rows are range-sorted across partitions, each partition numbers its own
rows, and a tiny table of per-partition counts gives each partition its
offset.  The sorted rows are checkpointed first so that both passes see the
same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasekit.session import cut_lineage

_LOCAL_BITS = (1 << 33) - 1


def with_sequence(df: DataFrame, order_cols: list[str], name: str = "seq") -> DataFrame:
    ordered = cut_lineage(df.orderBy(*order_cols)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS))))
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_pid", "_local", "_offset"))
