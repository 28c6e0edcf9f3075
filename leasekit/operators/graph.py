"""Lease identity groups: connected components of leases sharing a well id.

The graph is kept bipartite (lease - well id) rather than expanded into
lease pairs, so a well id shared by many leases costs one edge per lease,
not one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasekit.operators.components import connected_components
from leasekit.operators.pages import wellbore_links


def identity_edges(metadata: DataFrame, captures: DataFrame) -> DataFrame:
    """Distinct (lease_key, api_id) links from saved metadata and every wellbore link."""
    saved = metadata.filter(F.col("api_id").isNotNull()).select("lease_key", "api_id")
    pages = wellbore_links(captures).filter(F.col("lease_key").isNotNull()).select("lease_key", "api_id")
    return saved.unionByName(pages).distinct()


def lease_identity_groups(metadata: DataFrame, captures: DataFrame) -> DataFrame:
    """Group id and group size of every lease key with at least one well id."""
    edges = identity_edges(metadata, captures)
    # Leases sort before well ids, so the smallest node of a component is a lease.
    linked = connected_components(edges.select(F.concat(F.lit("0"), "lease_key").alias("a"),
                                               F.concat(F.lit("1"), "api_id").alias("b")))
    groups = linked.filter(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("lease_key"), F.expr("substring(component, 2)").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("size"))
    return groups.join(sizes, "group_id").select("lease_key", "group_id", "size")
