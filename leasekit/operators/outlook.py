"""What a lease will probably produce, and what leases like it have produced at the same age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasekit.functions.text import lease_key

PRODUCTS = ["gas", "oil"]
# How much less a figure counts for each month that it is older: those of the last year make up three quarters.
FADE = 0.9


def _months(period: str | Column) -> Column:
    return F.year(period) * 12 + F.month(period)


def production_forecast(latest: DataFrame, months: int = 12, fade: float = FADE) -> DataFrame:
    """Gas and oil of each lease for the months after its newest one, and a test on its last known ones.

    ``latest`` has one row per ``lease_key`` and ``period``.  A forecast is the
    mean of the lease's figures, which count less the older they are: monthly
    figures scatter so much that it beats the last one, and also a fitted
    decline.  The test's forecasts know only what was reported before its
    months, and leases without such figures have none.  Actual figures are null
    for months that aren't reported.  Negative volumes count as 0.
    """
    newest = F.max("period").over(Window.partitionBy("lease_key"))  # a lease has one row a month at most
    aged = latest.withColumn("newest", newest).withColumn("age", _months("newest") - _months("period"))

    def level(product: str, since: int) -> Column:
        """The weighted mean of figures that are ``since`` months old or older; null if there are none."""
        weight = F.when(F.col("age") >= since, F.pow(F.lit(fade), F.col("age") - since))
        return F.sum(F.greatest(f"{product}_production", F.lit(0.0)) * weight) / F.sum(weight)

    levels = aged.groupBy("lease_key", "newest").agg(
        *[level(p, since).alias(f"{p}_{name}") for p in PRODUCTS for since, name in ((0, "next"), (months, "test"))])
    ahead = F.explode(F.sequence(F.lit(1 - months), F.lit(months))).alias("ahead")
    rows = levels.select("*", ahead).filter("ahead > 0 OR gas_test IS NOT NULL")
    forecasts = [F.when(F.col("ahead") > 0, F.col(f"{p}_next")).otherwise(F.col(f"{p}_test")).alias(f"{p}_forecast") for p in PRODUCTS]
    actual = latest.select("lease_key", "period", *[F.col(f"{p}_production").alias(f"{p}_actual") for p in PRODUCTS])
    return (rows.select("lease_key", F.add_months("newest", F.col("ahead")).alias("period"), *forecasts)
            .join(actual, ["lease_key", "period"], "left"))


def type_curves(latest: DataFrame, leases: DataFrame, metadata: DataFrame) -> DataFrame:
    """Typical gas and oil production by month since first production, per county and well type.

    Month 1 of a lease is its first one with gas or oil; leases without are
    left out.  Later months without production count as 0, unreported ones
    leave a gap.  The well type is that of the lease's first row in
    ``leases``.  Unknown counties and types form groups of their own.
    """
    produced = (F.col("gas_production") > 0) | (F.col("oil_production") > 0)
    first = F.min(F.when(produced, F.col("period"))).over(Window.partitionBy("lease_key"))
    aged = (latest.withColumn("first", first).filter("period >= first")
            .withColumn("month_on", (_months("period") - _months("first") + 1).cast("int")))
    types = (leases.groupBy(lease_key("district", "lease_number").alias("lease_key"))
             .agg(F.min_by("well_type", F.struct("source_file", "line_no")).alias("well_type")))
    return (aged.join(types, "lease_key", "left").join(metadata.select("lease_key", "county"), "lease_key", "left")
            .groupBy("county", "well_type", "month_on")
            .agg(F.count("*").alias("leases"), *[f(f"{p}_production").alias(f"{p}_{name}") for p in PRODUCTS
                                                 for f, name in ((F.mean, "mean"), (F.median, "median"))]))
