"""Each lease's production beside that of the leases around it.

Leases are brought together by place.  Places within reach of each other meet
through cubes as wide as the reach, so each is compared with those of the cubes
around it only.  A place's surroundings are ranked once for all of its leases:
leaving a lease itself out moves the median by one rank at most, so the three
middle figures give the median of every lease there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasekit.operators.nearest import AXES, EARTH_KM, LAST_LEVEL, cube, great_circle_km, on_sphere
from leasekit.session import cut_lineage

PLACE = ["lat", "lon"]
PRODUCTS = ["gas", "oil"]


def places_within(places: DataFrame, max_km: float) -> DataFrame:
    """``lat, lon, near_lat, near_lon``: all pairs of places at most ``max_km`` apart, each also with itself."""
    straight = 2 * math.sin(min(max_km / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-9) + 1e-9
    level = min(LAST_LEVEL, max(0, math.floor(-math.log2(straight))))
    steps = range(-math.ceil(straight * (1 << level)), math.ceil(straight * (1 << level)) + 1)
    around = F.array(*[F.lit((i * (1 << 20) + j) * (1 << 20) + k) for i in steps for j in steps for k in steps])
    there = places.select(cube(level).alias("cube"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"))
    return (places.select(*PLACE, F.explode(F.transform(around, lambda step: cube(level) + step)).alias("cube"))
            .join(there, "cube").filter(great_circle_km("lat", "lon", "near_lat", "near_lon") <= max_km).drop("cube"))


def _median_without(product: str) -> Column:
    """The median of the surroundings without the lease's own figure, from the ``middle`` figures by rank."""
    middle, own = F.col(f"middle_{product}"), F.col(product)

    def left(rank: Column) -> Column:
        return F.when(F.get(middle, rank) < own, F.get(middle, rank)).otherwise(F.get(middle, rank + 1))

    return F.when(F.col("neighbours") > 0, (left(F.lit(0)) + left(1 - F.col("neighbours") % 2)) / 2)


def compare_neighbour_leases(latest: DataFrame, metadata: DataFrame, max_km: float = 20.0) -> DataFrame:
    """Mean monthly gas and oil of every located lease, and the medians of those at most ``max_km`` away.

    ``latest`` has one row per ``lease_key`` and ``period``.  Distances are great
    circles on a sphere; datums are not converted.  Leases without a month or
    without coordinates in range take no part.  Leases at one place are neighbours;
    without neighbours the medians are null.
    """
    means = latest.groupBy("lease_key").agg(*[F.avg(f"{p}_production").alias(p) for p in PRODUCTS])
    leases = cut_lineage(on_sphere(metadata.select("lease_key", *PLACE)).join(means, "lease_key"))
    places = cut_lineage(leases.groupBy(*PLACE, *AXES).agg(F.count("*").alias("leases")))
    near = cut_lineage(places_within(places, max_km))
    here = [F.col(c).alias(f"near_{c}") for c in PLACE]
    sizes = (near.join(places.select(*here, "leases"), ["near_lat", "near_lon"])
             .groupBy(*PLACE).agg((F.sum("leases") - 1).alias("neighbours")))
    figures = F.explode(F.array(*[F.struct(F.lit(p).alias("product"), F.col(p).alias("figure")) for p in PRODUCTS])).alias("f")
    # Ranks are counted while sorted rows pass by, so surroundings of any size need no memory of their own.
    ranked = (near.join(leases.select(*here, figures), ["near_lat", "near_lon"]).select(*PLACE, "f.*")
              .withColumn("rank", F.row_number().over(Window.partitionBy(*PLACE, "product").orderBy("figure")) - 1))
    first, last = F.floor((F.col("neighbours") - 1) / 2), F.floor(F.col("neighbours") / 2) + 1
    middle = (ranked.join(sizes, PLACE).filter(F.col("rank").between(first, last)).groupBy(*PLACE, "neighbours")
              .agg(*[F.array_sort(F.collect_list(F.when(F.col("product") == p, F.col("figure")))).alias(f"middle_{p}")
                     for p in PRODUCTS]))
    return leases.join(middle, PLACE).select(
        "lease_key", "neighbours", *PRODUCTS, *[_median_without(p).alias(f"neighbour_{p}") for p in PRODUCTS])
