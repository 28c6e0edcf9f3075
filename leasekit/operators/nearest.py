"""Nearest places on the sphere, found by halving space instead of comparing all pairs.

Places are points in space on a unit sphere, so neither the poles nor the
date line need care, and the straight line between two points grows with the
way along the surface.  Space is cut into cubes.  Beginning with large ones,
each cube that holds seekers is paired with the cubes that may hold the
nearest target of one of them: those no farther off than the farthest that
the best cube's targets can be.  Only pairs that stay are cut further, until
few targets are left to measure.  Work follows the number of cubes in use,
and places shared by many rows count once, so a crowded place or a seeker
far from every target costs no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasekit.session import cut_lineage

EARTH_KM = 6371.0
# Each step halves the sides of the cubes so many times; the last cubes are about 100 m wide.
STEP, LAST_LEVEL = 2, 16
# Cubes are no longer cut once their seekers have at most so many targets to measure.
FEW_TARGETS = 200
# Rounding of the bounds, far below a millimetre on the ground.
SLACK = 1e-12
AXES = ["x", "y", "z"]


def valid_place(lat: str, lon: str) -> Column:
    """True for a latitude and a longitude within their ranges."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def on_sphere(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Valid places as points ``x, y, z`` of the unit sphere; one place has one latitude and longitude."""
    pole = F.abs(lat) == 90
    placed = df.filter(valid_place(lat, lon)).withColumn(
        lon, F.when(pole, 0.0).when(F.col(lon) == 180, -180.0).otherwise(F.col(lon) + 0.0)).withColumn(lat, F.col(lat) + 0.0)
    phi, lam = F.radians(lat), F.radians(lon)
    return placed.withColumns({"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)})


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Distance along the surface, by the haversine formula."""
    half = [F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), 2) for a, b in ((lat1, lat2), (lon1, lon2))]
    h = half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1]
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cube(level: int) -> Column:
    """Number of the cube with sides of ``2 ** -level`` that holds a point."""
    at = [F.floor((F.col(c) + 1) * (1 << level)).cast("long") for c in AXES]
    return (at[0] * (1 << 20) + at[1]) * (1 << 20) + at[2]


def _boxes(points: DataFrame, level: int, name: str) -> DataFrame:
    """The cubes in use with their parents, numbers of points and tight bounds."""
    parent = cube(level - STEP) if level > STEP else F.lit(0).cast("long")
    bounds = [F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(f"{name}_{c}") for c in AXES]
    return points.groupBy(cube(level).alias(name), parent.alias(f"{name}_parent")).agg(F.count("*").alias(f"{name}_n"), *bounds)


def _gap(c: str) -> Column:
    """The least distance of two boxes along an axis."""
    return F.greatest(F.col(f"b_{c}.lo") - F.col(f"a_{c}.hi"), F.col(f"a_{c}.lo") - F.col(f"b_{c}.hi"), F.lit(0.0))


def _reach(c: str) -> Column:
    """The greatest distance of two points in the boxes along an axis."""
    return F.greatest(F.col(f"b_{c}.hi") - F.col(f"a_{c}.lo"), F.col(f"a_{c}.hi") - F.col(f"b_{c}.lo"))


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(lambda s, p: s + p, [p * p for p in parts]))


def cube_pairs(seekers: DataFrame, targets: DataFrame) -> list[tuple[int, DataFrame]]:
    """For each level the pairs of cubes ``a, b`` whose points are to be measured against each other.

    Every seeker lies in the cube ``a`` of exactly one level, and its nearest
    targets in the cubes ``b`` paired with it there.
    """
    pairs = seekers.sparkSession.range(1).select(F.lit(0).cast("long").alias("a_parent"), F.lit(0).cast("long").alias("b_parent"))
    found = []
    for level in range(STEP, LAST_LEVEL + 1, STEP):
        of_seeker = Window.partitionBy("a")
        near = (pairs.join(_boxes(seekers, level, "a"), "a_parent").join(_boxes(targets, level, "b"), "b_parent")
                .select("a", "b", "b_n", _length([_gap(c) for c in AXES]).alias("least"),
                        _length([_reach(c) for c in AXES]).alias("most"))
                .withColumn("bound", F.min("most").over(of_seeker)).filter(F.col("least") <= F.col("bound") + SLACK)
                .withColumn("ready", (F.sum("b_n").over(of_seeker) <= FEW_TARGETS) | F.lit(level == LAST_LEVEL)))
        near = cut_lineage(near.select("a", "b", "ready"))
        ready, more = near.agg(F.count_if("ready"), F.count_if(~F.col("ready"))).first()
        if ready:
            found.append((level, near.filter("ready").select("a", "b")))
        if not more:
            break
        pairs = near.filter("NOT ready").select(F.col("a").alias("a_parent"), F.col("b").alias("b_parent"))
    return found


def nearest_target(seekers: DataFrame, targets: DataFrame, target_id: str) -> DataFrame:
    """The nearest target of each distinct seeker place, at any distance: ``lat, lon, <target_id>, distance_km``.

    Both sides have ``lat`` and ``lon``; places out of range and nulls take
    no part.  Of targets at one distance the lowest id wins.  Without targets
    there are no rows.
    """
    seekers = cut_lineage(on_sphere(seekers.select("lat", "lon")).distinct())
    targets = cut_lineage(on_sphere(targets.select("lat", "lon", target_id)).groupBy("lat", "lon", *AXES)
                          .agg(F.min(target_id).alias(target_id)))
    there = targets.withColumnsRenamed({"lat": "t_lat", "lon": "t_lon"})
    measured = [seekers.withColumn("a", cube(level)).join(pairs, "a")
                .join(there.withColumn("b", cube(level)), "b")
                .select("lat", "lon", great_circle_km("lat", "lon", "t_lat", "t_lon").alias("distance_km"), target_id)
                for level, pairs in cube_pairs(seekers, targets.select(*AXES))]
    if not measured:
        return seekers.select("lat", "lon", F.lit(None).cast("string").alias(target_id),
                              F.lit(None).cast("double").alias("distance_km")).limit(0)
    nearest = F.min(F.struct("distance_km", target_id)).alias("n")
    return (reduce(DataFrame.unionByName, measured).groupBy("lat", "lon").agg(nearest)
            .select("lat", "lon", f"n.{target_id}", "n.distance_km"))


def nearest_disclosed_wells(metadata: DataFrame, index: DataFrame) -> DataFrame:
    """The nearest well of the coordinate index for every lease with coordinates.

    Distances are great circles on a sphere, in km to three decimals; the
    nearest well is decided before rounding, and of wells at one place the
    lowest number wins.  Datums are not converted.  ``lat`` and ``lon`` out of
    range or null take no part on either side.
    """
    leases = on_sphere(metadata.select("lease_key", "lat", "lon")).drop(*AXES)
    wells = index.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "api_number")
    return (leases.join(nearest_target(leases, wells, "api_number"), ["lat", "lon"])
            .select("lease_key", "api_number", F.round("distance_km", 3).alias("distance_km")))
