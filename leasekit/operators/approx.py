"""Approximate summaries: distinct wells, volume quantiles and heavy leases.

Each runs as one partially aggregated shuffle with fixed-size sketches per
group, so the cost does not depend on how skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasekit.functions.text import digits_only, lease_key
from leasekit.operators.pages import month_rows

# percentile_approx accuracy: rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_wells_by_county(disclosures: DataFrame) -> DataFrame:
    """Distinct wells and filings per county code (digits 3 to 5).

    Numbers are made distinct before they are counted, so no county gathers in
    one task, and the counts are exact.
    """
    rows = (disclosures.select(digits_only("APINumber").alias("api"))
            .filter(F.length("api") >= 5)
            .select(F.substring("api", 3, 3).alias("county_code"), "api"))
    return (rows.groupBy("county_code", "api").count()
            .groupBy("county_code").agg(F.count("*").alias("wells"), F.sum("count").alias("filings")))


def approx_gas_quantiles(captures: DataFrame) -> DataFrame:
    """Median and 90th percentile of monthly gas production per request district."""
    rows = month_rows(captures)
    q = F.percentile_approx("gas_production", F.array(F.lit(0.5), F.lit(0.9)), QUANTILE_ACCURACY)
    return (rows.groupBy("district").agg(F.count("*").alias("rows"), q.alias("q"))
            .select("district", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def capture_heavy_leases(captures: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Leases holding at least ``min_share`` of all captures with a lease.

    Counting per lease is a partially aggregated count, so it is exact at the
    cost of a sketch, and a hot lease costs no more than any other; the total
    is a scalar subquery over the same per-lease counts.
    """
    keyed = captures.filter(F.col("district").isNotNull() & F.col("lease_number").isNotNull()) \
        .select(lease_key("district", "lease_number").alias("lease_key"))
    counts = keyed.groupBy("lease_key").agg(F.count("*").alias("captures"))
    total = counts.agg(F.sum("captures")).scalar()
    return (counts
            .withColumn("share", F.col("captures") / total)
            .filter(F.col("share") >= min_share)
            .select("lease_key", "captures", "share"))
