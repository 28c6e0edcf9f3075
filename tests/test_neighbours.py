"""Comparison with neighbouring leases against all pairs, on invented coordinates and volumes."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from builders import table
from leasekit.operators import neighbours
from test_nearest import _km


def _run(spark, places, volumes, **options):
    metadata = table(spark, "lease_metadata", [(f"01/{i}", None, None, None, None, lat, lon, None) for i, (lat, lon) in enumerate(places)])
    months = [(f"01/{i}", dt.date(2020, m + 1, 1), gas, oil) for i, rows in enumerate(volumes) for m, (gas, oil) in enumerate(rows)]
    latest = spark.createDataFrame(months, "lease_key string, period date, gas_production double, oil_production double")
    return {r.lease_key: tuple(r)[1:] for r in neighbours.compare_neighbour_leases(latest, metadata, **options).collect()}


@pytest.mark.parametrize("max_km", [20.0, 3_000.0, 30_000.0])
def test_medians_equal_all_pairs(spark, max_km):
    rng = random.Random(5)
    places = ([(31 + rng.random(), -102 + rng.random()) for _ in range(120)] + [(31.5, -101.5)] * 40
              + [(10.0, 179.95), (10.0, -179.95), (10.0, 180.0), (90.0, 5.0), (89.95, -170.0), (-45.0, 10.0)])
    volumes = [[(float(rng.randrange(9)), float(rng.randrange(3))) for _ in range(rng.randrange(1, 4))] for _ in places]
    means = [[statistics.fmean(column) for column in zip(*rows)] for rows in volumes]
    got = _run(spark, places, volumes, max_km=max_km)
    assert len(got) == len(places)
    for i, place in enumerate(places):
        near = [means[j] for j, other in enumerate(places) if j != i and _km(place, other) <= max_km]
        medians = [statistics.median(column) for column in zip(*near)] or [None, None]
        assert got[f"01/{i}"] == (len(near), *map(pytest.approx, means[i]), *[m if m is None else pytest.approx(m) for m in medians])


def test_leases_without_place_or_months_take_no_part(spark):
    places = [(30.0, -100.0), (30.0, -100.0), (91.0, 0.0), (None, -100.0), (30.0, -100.0)]
    got = _run(spark, places, [[(4.0, 1.0)], [(6.0, 0.0), (8.0, 0.0)], [(1.0, 1.0)], [(1.0, 1.0)], []])
    assert got == {"01/0": (1, 4.0, 1.0, 7.0, 0.0), "01/1": (1, 7.0, 0.0, 4.0, 1.0)}
    assert _run(spark, places[:1], [[(4.0, 1.0)]]) == {"01/0": (0, 4.0, 1.0, None, None)}
    assert _run(spark, [], []) == {}
