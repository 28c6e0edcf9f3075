"""Coordinates of all leases and listed wells on one datum, NAD83.

NAD27 coordinates are taken to earth-centred axes, moved by the three published
parameters between the datums, and read off the newer ellipsoid again.  All of
it is column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasekit.operators.nearest import valid_place

# Semi-axes of the NAD27 ellipsoid (Clarke 1866) and of the NAD83 one (GRS 80), in metres.
CLARKE_1866 = (6378206.4, 6356583.8)
GRS_80 = (6378137.0, 6378137.0 * (1 - 1 / 298.257222101))
# What is added to earth-centred X, Y and Z, in metres.
NAD27_TO_NAD83 = (-8.0, 160.0, 176.0)


def shifted(lat: Column, lon: Column) -> tuple[Column, Column]:
    """NAD27 latitude and longitude in degrees, at height 0, as NAD83 ones."""
    major, minor = CLARKE_1866
    phi, lam = F.radians(lat), F.radians(lon)
    flat = 1 - (minor / major) ** 2
    radius = major / F.sqrt(1 - flat * F.pow(F.sin(phi), 2))
    x = radius * F.cos(phi) * F.cos(lam) + NAD27_TO_NAD83[0]
    y = radius * F.cos(phi) * F.sin(lam) + NAD27_TO_NAD83[1]
    z = radius * (1 - flat) * F.sin(phi) + NAD27_TO_NAD83[2]
    # Bowring's formula for the latitude: off by far less than a millimetre near the ground.
    major, minor = GRS_80
    out, flat = F.hypot(x, y), 1 - (minor / major) ** 2
    steep = F.atan2(z * major, out * minor)
    new = F.atan2(z + flat / (1 - flat) * minor * F.pow(F.sin(steep), 3), out - flat * major * F.pow(F.cos(steep), 3))
    return F.degrees(new), F.degrees(F.atan2(y, x))


def common_datum_locations(metadata: DataFrame, wells: DataFrame) -> DataFrame:
    """Leases of ``metadata`` and distinct wells (``api_number, latitude, longitude, datum``) with NAD83 coordinates.

    WGS84, a null and any unknown datum count as equal to NAD83.  Places
    without coordinates, or with such out of range, are left out.
    """
    def places(rows: DataFrame, kind: str, key: str, lat: str, lon: str) -> DataFrame:
        return rows.filter(valid_place(lat, lon)).select(
            F.lit(kind).alias("place_kind"), F.col(key).alias("place_id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"),
            F.col("datum").alias("source_datum"))

    every = places(metadata, "lease", "lease_key", "lat", "lon").unionByName(
        places(wells, "well", "api_number", "latitude", "longitude").distinct())
    lat, lon = shifted(F.col("lat"), F.col("lon"))
    old = F.coalesce(F.col("source_datum") == "NAD27", F.lit(False))
    return every.select("place_kind", "place_id", F.when(old, lat).otherwise(F.col("lat")).alias("latitude"),
                        F.when(old, lon).otherwise(F.col("lon")).alias("longitude"), "source_datum")
