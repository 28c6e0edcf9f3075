"""Month coverage state: masks, held months, ranges, requests and merges."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import table
from helpers import spark_rows
from leasekit.operators import coverage

_masks = st.lists(st.tuples(st.sampled_from(["01/1", "7C/22", "08/003"]), st.integers(2015, 2018),
                            st.integers(0, 8191)), max_size=12)


@settings(max_examples=15, deadline=None)
@given(_masks)
def test_held_months_inverts_masks(spark, rows):
    masks = table(spark, "month_masks", rows)
    held = coverage.held_months(masks)
    rebuilt = coverage.masks_from_months(held.select("lease_key", "period"))
    want = {}
    for k, y, m in rows:
        if m & 4095:
            want[(k, y)] = want.get((k, y), 0) | (m & 4095)
    assert {(r.lease_key, r.year): r.month_mask for r in rebuilt.collect()} == want


@settings(max_examples=10, deadline=None)
@given(_masks, _masks)
def test_merge_is_idempotent_and_order_free(spark, a, b):
    ta, tb = table(spark, "month_masks", a), table(spark, "month_masks", b)
    ab = spark_rows(coverage.merge_mask_tables(ta, tb))
    assert ab == spark_rows(coverage.merge_mask_tables(tb, ta))
    assert ab == spark_rows(coverage.merge_mask_tables(ta, tb, ta))


def _leases(spark, rows):
    return table(spark, "leases", [(n, d, "X", t, "f.csv", i) for i, (n, d, t) in enumerate(rows)])


def test_year_coverage_and_missing_ranges(spark):
    leases = _leases(spark, [("22", "7C", "Oil"), ("22", "7C", "Gas"), ("5", "01", "Unknown")])
    masks = table(spark, "month_masks", [("7C/22", 2020, 4095), ("7C/22", 2021, 1), ("7C/22", 2021, 4094),
                                        ("7C/22", 2022, 7), ("01/5", 2020, 4095 | 8192)])
    cov = coverage.year_coverage(leases, masks, 2020, 2023)
    got = {(r.lease_key, r.year): (r.held, r.complete, r.already_have) for r in cov.collect()}
    assert got[("7C/22", 2021)] == (12, True, 27)
    assert got[("7C/22", 2022)] == (3, False, 27)
    assert got[("01/5", 2020)] == (12, True, 12)
    ranges = [tuple(r) for r in coverage.missing_ranges(cov).orderBy("lease_key").collect()]
    assert ranges == [("01/5", 2021, 2023, 3), ("7C/22", 2022, 2023, 2)]
    assert coverage.year_coverage(leases, masks, 2024, 2023).count() == 0


def test_production_requests_span_first_to_last_incomplete_year(spark):
    leases = _leases(spark, [("22", "7C", "Unknown"), ("22", "7C", "Oil"), ("1234567", "XX", "Oil"),
                             ("9", "01", "Gas")])
    districts = table(spark, "districts", [("7C", "09"), ("01", "01")])
    masks = table(spark, "month_masks", [("7C/22", 2021, 4095), ("01/9", 2020, 4095), ("01/9", 2022, 4095)])
    reqs = coverage.production_requests(leases, masks, districts, 2020, 2022)
    got = {r.lease_key: tuple(r)[1:] for r in reqs.collect()}
    assert got["7C/22"] == ("00022", "09", "Gas", dt.date(2020, 1, 1), dt.date(2022, 12, 31), 2, 12)
    assert got["XX/1234567"] == ("1234567", "XX", "Oil", dt.date(2020, 1, 1), dt.date(2022, 12, 31), 3, 0)
    assert got["01/9"][3:] == (dt.date(2021, 1, 1), dt.date(2021, 12, 31), 1, 24)
    assert coverage.production_requests(leases, masks, districts, 2023, 2020).count() == 0


def test_coverage_holes(spark):
    masks = table(spark, "month_masks", [("A", 2020, 0b100000000001), ("A", 2021, 0b10), ("B", 2020, 1)])
    got = [tuple(r) for r in coverage.coverage_holes(masks).orderBy("gap_start").collect()]
    assert got == [("A", dt.date(2020, 2, 1), dt.date(2020, 11, 1), 10),
                   ("A", dt.date(2021, 1, 1), dt.date(2021, 1, 1), 1)]


def test_state_stats_on_empty_state(spark):
    meta = table(spark, "lease_metadata", [])
    masks = table(spark, "month_masks", [])
    assert tuple(coverage.state_stats(meta, masks).first()) == (0, 0, 0, 0)
    masks = table(spark, "month_masks", [("A", 2020, 4095 | 4096), ("B", 2020, 0)])
    meta = table(spark, "lease_metadata", [("C", None, None, None, None, None, None, None)])
    assert tuple(coverage.state_stats(meta, masks).first()) == (3, 12, 1, 2)


def test_held_months_ignore_high_bits(spark):
    masks = table(spark, "month_masks", [("A", 2020, 4096 | 2)])
    assert [r.month for r in coverage.held_months(masks).collect()] == [2]
    assert coverage.held_months(masks).filter(F.col("period") != F.lit(dt.date(2020, 2, 1))).count() == 0


def test_select_production_keeps_rows_inside_each_request(spark):
    monthly = spark.createDataFrame(
        [("01/7", dt.date(2019, 12, 1), 1.0), ("01/7", dt.date(2020, 1, 1), 2.0), ("01/7", dt.date(2021, 12, 1), 3.0),
         ("01/7", dt.date(2022, 1, 1), 4.0), ("01/8", dt.date(2020, 6, 1), 5.0)],
        "lease_key string, period date, gas double")
    requests = spark.createDataFrame([("01/007", dt.date(2020, 1, 1), dt.date(2021, 12, 31))],
                                     "lease_key string, start_date date, end_date date")
    got = sorted((r.lease_key, r.gas) for r in coverage.select_production(monthly, requests).collect())
    assert got == [("01/007", 2.0), ("01/007", 3.0)]


def test_download_spans_are_the_cheapest_of_all_splits(spark):
    from itertools import combinations
    from random import Random

    rng, rows, want = Random(1), [], {}
    for lease in range(40):
        years = sorted(rng.sample(range(2008, 2024), rng.randint(1, 9)))
        starts = [y for y in years if y - 1 not in years]
        runs = [(f, next(y for y in years if y >= f and y + 1 not in years)) for f in starts]
        rows += [(str(lease), f, t, t - f + 1) for f, t in runs]
        splits = [[0, *cuts, len(runs)] for n in range(len(runs)) for cuts in combinations(range(1, len(runs)), n)]
        want[str(lease)] = min(sum(10 + 4 * (runs[b - 1][1] - runs[a][0] + 1) for a, b in zip(s, s[1:])) for s in splits)
    ranges = spark.createDataFrame(rows, "lease_key string, first_year int, last_year int, years int")
    spans = coverage.download_spans(ranges, request_cost=10, year_cost=4).collect()
    assert {k: sum(r.cost for r in spans if r.lease_key == k) for k in want} == want
    assert sum(r.incomplete_years for r in spans) == sum(r[3] for r in rows)


def test_held_months_are_dropped_on_the_way_to_other_lease_data(spark):
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    rows = spark.createDataFrame([("01/1", jan), ("01/1", feb), ("01/1", dt.date(2021, 1, 1)), ("01/1", None), ("01/2", jan), (None, jan)],
                                 "lease_key string, period date")
    masks = table(spark, "month_masks", [("01/1", 2020, 1), ("01/1", 2020, 1), ("01/1", 2021, None), ("01/1", None, 1), ("01/2", 2020, 2),
                                         ("01/2", 2020, 4), (None, 2020, 1)])
    left = coverage.drop_held(rows, masks)
    assert {tuple(r) for r in left.collect()} == {("01/1", feb), ("01/1", dt.date(2021, 1, 1)), ("01/1", None), ("01/2", jan), (None, jan)}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = left.join(table(spark, "lease_metadata", []), "lease_key", "left")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 3  # one for each table
