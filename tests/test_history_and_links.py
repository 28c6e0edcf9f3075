"""Production as known, breaks, operator links, searches and datums against brute force, on invented pages and names."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import captures, counted, page, table, volumes
from leasekit.operators import as_known, breaks, datum, operator_names

START = dt.datetime(2025, 1, 1)
COUNTY, GAS = "<td>{}</td><td>7</td>", "Current Operator Name:</td><td><strong>{}</strong>Current Operator Number:</td><td><strong>{}</strong>"


def test_production_as_known_at_every_time(spark):
    rng = random.Random(4)
    rows, facts = [], []
    for i in range(1, 61):
        at = START + dt.timedelta(days=rng.randint(0, 70), hours=rng.choice([0, 0, 5]))
        lease, kind = rng.choice("12"), rng.choice(["production", "production", "county", "lease_detail"])
        if kind == "production":
            figures = {m: rng.randint(0, 2) for m in rng.sample(["Jan", "Feb"], rng.randint(1, 2))}
            rows.append(page(lease, *[volumes(f"{m} 2020", v, 1) for m, v in figures.items()], fetched_at=at))
            facts += [(at, i, lease, m, v) for m, v in figures.items()]
        else:
            value = rng.choice(["ANDREWS", "MARTIN"])
            body = COUNTY.format(value) if kind == "county" else GAS.format(value, 7)
            rows.append({"kind": kind, "district": "01", "lease_number": lease, "body": body, "fetched_at": at})
            facts.append((at, i, lease, kind, value))
    saved = table(spark, "lease_metadata", [("01/1", "LAMB", None, "OLD", "1", 3.0, 4.0, "NAD27")])
    counties = table(spark, "counties", [("ANDREWS", "003"), ("MARTIN", "311")])
    found = as_known.production_as_known(captures(spark, rows), saved, counties).collect()
    for lease, month in itertools.product("12", (1, 2)):
        spans = sorted((r for r in found if r.lease_key == f"01/{lease}" and r.period.month == month), key=lambda r: r.valid_from)
        assert all(a.valid_to == b.valid_from and a.valid_from < a.valid_to for a, b in zip(spans, spans[1:]))
        assert spans[-1].valid_to is None and all(tuple(a)[4:] != tuple(b)[4:] for a, b in zip(spans, spans[1:]))
        for time in [START + dt.timedelta(hours=h) for h in range(-3, 24 * 75, 5)]:
            def newest(what, known=None):
                values = sorted(f for f in facts if f[2] == lease and f[3] == what and f[0] <= time)
                return values[-1][4] if values else known
            gas = newest({1: "Jan", 2: "Feb"}[month])
            row = [r for r in spans if r.valid_from <= time and (r.valid_to is None or time < r.valid_to)]
            assert len(row) == (gas is not None)
            if row:
                mine = lease == "1"
                assert (row[0].gas_production, row[0].county, row[0].operator, row[0].datum) == (
                    gas, newest("county", "LAMB" if mine else None), newest("lease_detail", "OLD" if mine else None), "NAD27" if mine else None)
    assert as_known.production_as_known(captures(spark, []), saved, counties).count() == 0


def test_reports_are_moved_once_for_their_days_and_once_for_their_months(spark):
    twice = page("1", volumes("Jan 2020", 9, 1), volumes("Jan 2020", 5, 1), capture_id=7, fetched_at=START)
    rows = [twice, twice, page("1", volumes("Jan 2020", 5, 1), fetched_at=START + dt.timedelta(hours=1)),
            page("1", volumes("Jan 2020", 6, 1), fetched_at=START + dt.timedelta(days=1)), page(None, volumes("Jan 2020", 8, 1)), page("2")]
    found = as_known.figure_versions(captures(spark, rows))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert [(r.lease_key, r.valid_from, r.valid_to, r.figures.gas_production) for r in found.orderBy("valid_from").collect()] == [
        ("01/1", START, START + dt.timedelta(days=1), 5.0), ("01/1", START + dt.timedelta(days=1), None, 6.0)]


def test_leases_with_few_or_many_versions_are_joined_alike(spark, monkeypatch):
    rows = [page("1", volumes("Jan 2020", i % 3, 1), fetched_at=START + dt.timedelta(days=25 * i)) for i in range(9)]
    rows += [{"kind": "lease_detail", "district": "01", "lease_number": "1", "body": GAS.format("AB"[i % 2], 7),
              "fetched_at": START + dt.timedelta(days=40 * i + 3)} for i in range(5)]
    saved, counties = table(spark, "lease_metadata", []), table(spark, "counties", [])

    def found():
        return sorted(map(tuple, as_known.production_as_known(captures(spark, rows), saved, counties).collect()), key=lambda r: r[2])

    few = found()
    monkeypatch.setattr(as_known, "FEW_VERSIONS", 0)
    assert found() == few and len(few) == 14


def test_figures_of_most_leases_are_joined_without_copies(spark):
    versions = spark.createDataFrame([("01/1", START, None), ("01/2", START, None)], "lease_key string, valid_from timestamp, valid_to timestamp")
    busy = spark.createDataFrame([("01/2", True)], "lease_key string, busy boolean")
    ends = [F.lit(START + dt.timedelta(days=days)) for days in (0, 300)]
    bins = as_known.in_bins(versions, busy, *ends).groupBy("lease_key").count().collect()
    assert {r.lease_key: r["count"] for r in bins} == {"01/1": 1, "01/2": 11}


def test_reports_are_parsed_once_for_operator_links(spark):
    names = ["Example Oil Company", "EXAMPLE OIL COMPANY."]  # made up
    rows = [page("1", volumes("Jan 2020", 1, 1, names[0], "7", "FIELD", "8")), page("2", volumes("Jan 2020", 1, 1, names[1], "FIELD"))]
    seen, read = counted(captures(spark, rows))
    found = operator_names.operators_by_name(seen, table(spark, "lease_metadata", [])).collect()
    assert [tuple(r) for r in found] == [(names[1], "7", names[0], 1.0)]
    assert read.value == 2 * len(rows)  # once for the reports, once for the lease detail pages


def _least(values: np.ndarray, penalty: float) -> float:
    """The lowest total over all ways to cut, by trying them."""
    def total(edges):
        return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * (len(edges) - 2)
    inner = range(3, len(values) - 2)
    ways = [(0, *c, len(values)) for n in range(3) for c in itertools.combinations(inner, n)]
    return min(total(w) for w in ways if len(values) < 6 or all(b - a >= 3 for a, b in zip(w, w[1:])))


def test_cuts_have_the_least_total():
    draw = np.random.default_rng(2)
    series = [draw.normal(size=n) + 3 * (np.arange(n) > n // 2) * (n % 2) for n in (0, 1, 2, 5, 6, 7, 9, 10, 11)]
    for values, cuts in zip(series, breaks.best_cuts(series, 2.0)):
        edges = [0, *cuts, len(values)]
        assert len(values) < 6 or min(np.diff(edges)) >= 3
        if len(values):
            total = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + 2.0 * len(cuts)
            assert total == pytest.approx(_least(values, 2.0))


def test_shut_ins_and_restarts_are_found(spark):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(30)]
    rows = [("01/1", m, 0.0 if 10 <= i < 18 else 5000.0 + i, 8.0) for i, m in enumerate(months)] + [("01/2", months[0], None, -3.0)]
    latest = spark.createDataFrame(rows, "lease_key string, period date, gas_production double, oil_production double")
    found = breaks.production_breaks(latest).orderBy("period").collect()
    assert [(r.lease_key, r.product, r.period) for r in found] == [("01/1", "gas", months[10]), ("01/1", "gas", months[18])]
    assert found[0].level_after == found[1].level_before == 0 and found[0].level_before == pytest.approx(5004.5, abs=0.1)
    assert breaks.production_breaks(latest.filter("false")).count() == 0


def test_operator_links_match_all_pairs(spark):
    rng = random.Random(6)
    words = ["NORTH", "SOUTH", "OIL", "GAS", "ENERGY", "PETROLEUM", "É&P", "CO", "LLC"]
    names = sorted({" ".join(rng.sample(words, rng.randint(1, 5))) for _ in range(150)} | {"", "--", "A", "a."})
    given = names[::2] + [n.replace("OIL", "Oil,").replace("LLC", "L.L.C") for n in names[::3]] + [n + "S" for n in names[::4]]
    carried = spark.createDataFrame([(n, None) for n in given] + [("KNOWN", "5"), (None, None)], "operator string, operator_no string")
    directory = [(str(i), names[i:i + 2]) for i in range(0, len(names), 2)]

    def runs(name):
        text = re.sub(r"[\W_]", "", name.upper())
        return {text[i:i + 3] for i in range(max(1, len(text) - 2))} - {""}

    want = set()
    for name, (number, known) in itertools.product(set(given), directory):
        near = [(-len(a & b) / len(a | b), k) for k in known if (a := runs(name)) and (b := runs(k))]
        if near and -min(near)[0] >= 0.8:
            want.add((name, number, min(near)[1], -min(near)[0]))
    found = operator_names.link_operator_names(carried, spark.createDataFrame(directory, "operator_no string, names array<string>"))
    assert {tuple(r) for r in found.collect()} == want and len(want) > 50


def test_old_coordinates_move_to_the_new_datum(spark):
    leases = table(spark, "lease_metadata", [("01/1", None, None, None, None, 31.0, -100.0, "NAD27"), ("01/2", None, None, None, None, 31.0, -100.0, None),
                                             ("01/3", None, None, None, None, 99.0, -100.0, "NAD27"), ("01/4", None, None, None, None, None, None, None)])
    wells = spark.createDataFrame([("42", 31.0, -100.0, "WGS84")] * 2, "api_number string, latitude double, longitude double, datum string")
    found = {r.place_id: (round(r.latitude, 7), round(r.longitude, 7)) for r in datum.common_datum_locations(leases, wells).collect()}
    assert found == {"01/1": (31.0001945, -100.0003734), "01/2": (31.0, -100.0), "42": (31.0, -100.0)}
