"""Nearest places against a comparison of all pairs, on invented coordinates."""

from __future__ import annotations

import math
import random

from builders import table
from leasekit.operators import nearest


def _km(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in place] for place in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _metadata(spark, places):
    return table(spark, "lease_metadata", [(f"01/{i}", None, None, None, None, lat, lon, None) for i, (lat, lon) in enumerate(places)])


def _index(spark, wells):
    return spark.createDataFrame([(n, lat, lon, 1) for n, (lat, lon) in wells], "api_number string, latitude double, longitude double, row_no long")


def test_nearest_well_equals_all_pairs(spark):
    rng = random.Random(3)
    crowd = [(31 + rng.random() / 50, -102 + rng.random() / 50) for _ in range(1500)]
    anywhere = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    edges = [(10.0, 179.999), (10.0, -179.9), (89.99, 12.0), (-90.0, 55.0), (0.0, 0.0)]
    wells = [(f"{i:05d}", p) for i, p in enumerate(crowd + anywhere + edges)]
    seekers = ([(31 + rng.random() / 20, -102 + rng.random() / 20) for _ in range(60)] + [(-31.0, 78.0)] * 3
               + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
               + [(10.0, -180.0), (10.0, 180.0), (90.0, -170.0), (-90.0, 1.0)])
    got = {r.lease_key: (r.api_number, r.distance_km)
           for r in nearest.nearest_disclosed_wells(_metadata(spark, seekers), _index(spark, wells)).collect()}
    assert len(got) == len(seekers)
    for i, place in enumerate(seekers):
        number, km = min(((n, _km(place, w)) for n, w in wells), key=lambda x: (round(x[1], 9), x[0]))
        assert got[f"01/{i}"] == (number, round(km, 3))


def test_places_out_of_range_take_no_part_and_ties_go_to_the_lowest_number(spark):
    leases = _metadata(spark, [(30.0, -100.0), (91.0, 0.0), (None, -100.0), (30.0, float("nan")), (30.0, 180.5)])
    wells = [("42-9", (31.0, -100.0)), ("42-10", (31.0, -100.0)), ("00", (95.0, -100.0)), ("01", (float("nan"), 0.0))]
    assert [tuple(r) for r in nearest.nearest_disclosed_wells(leases, _index(spark, wells)).collect()] == [("01/0", "42-10", 111.195)]
    assert nearest.nearest_disclosed_wells(leases, _index(spark, [])).count() == 0
    assert nearest.nearest_disclosed_wells(_metadata(spark, []), _index(spark, wells)).count() == 0
