"""Reports, sketches, the identity graph and the well type model, checked against brute force."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from builders import captures, table
from leasekit.operators import approx, graph, model, pages, reports
from leasekit.sources.tables import Tables


@pytest.fixture(scope="module")
def sf01(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.01"))


def test_late_captures_brute_force(spark):
    rng = random.Random(7)
    times = [rng.randint(0, 10_000) for _ in range(300)]
    import datetime as dt
    base = dt.datetime(2025, 1, 1)
    caps = captures(spark, [{"kind": "gis", "fetched_at": base + dt.timedelta(seconds=t)} for t in times])
    want = {}
    for i, t in enumerate(times):
        before = max(times[:i], default=None)
        if before is not None and before > t:
            want[i + 1] = before - t
    got = {r.capture_id: r.lag_seconds for r in reports.late_captures(caps).collect()}
    assert got == want


def test_operator_changes_follow_capture_order(spark):
    def page(op):
        return f"<tr><td><strong>Jan 2020</strong></td><td>1</td><td>1</td><td>1</td><td>1</td><td>{op}</td><td>F</td></tr>"
    caps = captures(spark, [{"kind": "production", "district": "01", "lease_number": "1", "body": page(op)}
                            for op in ["A", "A", "B", "", "B", "A"]])
    got = [(r.capture_id, r.previous_operator, r.operator) for r in reports.operator_changes(caps).orderBy("capture_id").collect()]
    assert got == [(3, "A", "B"), (6, "B", "A")]


def test_identity_groups_match_brute_force(spark):
    rng = random.Random(3)
    links = {(f"01/{rng.randint(1, 40)}", str(rng.randint(1, 30))) for _ in range(60)}
    meta = table(spark, "lease_metadata", [(k, None, a, None, None, None, None, None) for k, a in links])
    empty = captures(spark, [{"kind": "gis"}])
    got = {r.lease_key: (r.group_id, r.size) for r in graph.lease_identity_groups(meta, empty).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_api = {}
    for k, a in links:
        by_api.setdefault(a, []).append(k)
    for ks in by_api.values():
        for k in ks[1:]:
            parent[find(k)] = find(ks[0])
    comps = {}
    for k, _ in links:
        comps.setdefault(find(k), set()).add(k)
    want = {k: (min(c), len(c)) for c in comps.values() for k in c}
    assert got == want


def test_distinct_wells_within_bound(sf01):
    got = {r.county_code: (r.wells, r.filings) for r in approx.approx_distinct_wells_by_county(sf01.disclosures).collect()}
    digits = sf01.disclosures.select(F.regexp_replace("APINumber", r"\D", "").alias("d")).filter(F.length("d") >= 5)
    exact = {r.c: (r.w, r.n) for r in digits.groupBy(F.substring("d", 3, 3).alias("c"))
             .agg(F.count_distinct("d").alias("w"), F.count("*").alias("n")).collect()}
    assert set(got) == set(exact)
    for code, (w, n) in exact.items():
        assert got[code][1] == n
        assert got[code][0] == w if w < 100 else abs(got[code][0] - w) <= 0.05 * w


def test_gas_quantiles_within_rank_bound(sf01):
    rows = pages.month_rows(sf01.captures)
    got = {r.district: r for r in approx.approx_gas_quantiles(sf01.captures).collect()}
    values = {}
    for r in rows.select("district", "gas_production").collect():
        values.setdefault(r.district, []).append(r.gas_production)
    assert set(got) == set(values)
    for d, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[d].rows == n
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_leases_exact_threshold(sf01):
    got = {r.lease_key: (r.captures, r.share) for r in approx.capture_heavy_leases(sf01.captures).collect()}
    keyed = sf01.captures.filter(F.col("district").isNotNull() & F.col("lease_number").isNotNull())
    total = keyed.count()
    counts = {r.k: r.n for r in keyed.groupBy(pages.request_lease_key().alias("k")).agg(F.count("*").alias("n")).collect()}
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in got and abs(got[k][0] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert k not in got
    assert "3B/330001" in got


def test_well_type_model_held_out_accuracy(sf01):
    data = model.training_set(sf01.leases, sf01.captures).filter(F.col("label").isNotNull()).cache()
    test = data.filter((F.xxhash64("lease_key", F.lit(11)) % 5) == 0)
    train = data.join(test.select("lease_key"), "lease_key", "left_anti")
    assembler, fitted = model.fit(train)
    pred = model.predict(assembler, fitted, test)
    accuracy = pred.select(F.avg((F.when(F.col("predicted") == "Gas", 1.0).otherwise(0.0) == F.col("label"))
                                 .cast("double"))).first()[0]
    assert test.count() >= 20 and accuracy >= 0.85
    out = model.infer_well_type(sf01.leases, sf01.captures)
    assert out.filter((F.col("probability") < 0.5) | (F.col("probability") > 1.0)).count() == 0
    assert out.select("predicted").distinct().count() >= 1
