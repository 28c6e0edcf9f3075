"""Figures over time, operators, catalogs of all sources and saved state, each against a result written by hand."""

from __future__ import annotations

import datetime as dt
import os

from builders import captures, page, table, volumes
from helpers import spark_rows
from leasekit.operators import coverage, reports
from leasekit.sources import legacy

JAN, FEB, MAR, APR = (dt.date(2020, m, 1) for m in (1, 2, 3, 4))


def test_history_puts_late_captures_in_their_place(spark):
    day = dt.datetime(2021, 1, 1)
    times = [day, day + dt.timedelta(days=3), day + dt.timedelta(days=1), day + dt.timedelta(days=4)]
    figures = [1, 1, 2, 1]
    caps = captures(spark, [page("007", volumes("Jan 2020", 9, 0), volumes("Jan 2020", gas, 0), fetched_at=at)
                            for gas, at in zip(figures, times)] + [page(None, volumes("Jan 2020", 5, 0))])
    got = [(r.lease_key, r.version, r.valid_from, r.valid_to, r.captures, r.gas_production)
           for r in reports.production_history(caps).orderBy("version").collect()]
    assert got == [("01/7", 1, times[0], times[2], 1, 1.0), ("01/7", 2, times[2], times[1], 1, 2.0),
                   ("01/7", 3, times[1], None, 2, 1.0)]


def test_decline_counts_gaps_and_leaves_out_idle_months(spark):
    caps = captures(spark, [
        page("1", volumes("Jan 2020", 800, 5), volumes("Feb 2020", 400, 0), volumes("Apr 2020", 1, 0)),
        page("1", volumes("Apr 2020", 100, 0)), page("2", volumes("Jan 2020", 0, 0)),
        page("3", volumes("Dec 2019", 7, 1), volumes("Jan 2020", 7, 2)), page(None, volumes("Jan 2020", 1, 1))])
    assert spark_rows(reports.lease_decline_rates(caps)) == [
        ("01/1", 3, 0.5, 1, None), ("01/2", 0, None, 0, None), ("01/3", 2, 0.0, 2, -1.0)]


def test_portfolio_counts_volumes_for_the_latest_operator(spark):
    caps = captures(spark, [
        page("1", volumes("Jan 2020", 10, 1, "ALPHA", "11", "F", "1")),
        page("1", volumes("Feb 2020", 20, 2, "BETA", "22", "F", "1")),
        page("2", volumes("Feb 2020", 30, 3, "BETA", "23", "F", "1")),
        page(None, volumes("Mar 2020", 99, 9, "BETA", "24", "F", "1"))])
    saved = table(spark, "lease_metadata", [("01/2", None, None, "OLD", "9", None, None, None),
                                            ("02/5", None, None, "ALPHA", None, None, None, None)])
    assert spark_rows(reports.operator_portfolio(caps, saved)) == [
        ("ALPHA", 1, 1, ("11",), None, None, None), ("BETA", 2, 1, ("22", "23", "24"), FEB, 50.0, 5.0)]


def test_directory_brings_spellings_together(spark):
    detail = ("<p>Current Operator Name: <strong>ALPHA, INC</strong></p>"
              "<p>Current Operator Number: <strong>11</strong></p>")
    caps = captures(spark, [
        {"kind": "lease_detail", "district": "01", "lease_number": "2", "body": detail},
        page("1", volumes("Jan 2020", 10, 1, "ALPHA INC", "11", "F", "1")),
        page(None, volumes("Jan 2020", 10, 1, "ALPHA INC", "11", "F", "1"))])
    saved = table(spark, "lease_metadata", [("01/3", None, None, "OLD", "9", None, None, None),
                                            ("01/1", None, None, "ZETA", "11", None, None, None),
                                            ("01/4", None, None, "NONE", None, None, None, None),
                                            ("01/5", None, None, "ALSO OLD", "9", None, None, None)])
    assert spark_rows(reports.operator_directory(caps, saved)) == [
        ("11", "ALPHA INC", ("ALPHA INC", "ALPHA, INC", "ZETA"), 2), ("9", "ALSO OLD", ("ALSO OLD", "OLD"), 2)]


def test_lost_months_are_found_once(spark):
    caps = captures(spark, [page("1", volumes("Jan 2020", 1, 1), volumes("Mar 2020", 1, 1))])
    masks = table(spark, "month_masks", [("01/1", 2020, 0b011), ("01/1", 2020, 0b010), ("01/9", 2019, 0b101 | 1 << 14)])
    lost = coverage.repair_month_state(masks, caps)
    assert spark_rows(lost) == [("01/1", 2020, 3, 2, 1), ("01/9", 2019, 5, 5, 2)]
    assert coverage.repair_month_state(coverage.without_lost_months(masks, lost), caps).count() == 0


def test_older_coordinate_indexes(spark):
    docs = spark.createDataFrame([
        (2, "b", '{"1": ["9", "9"], "2": ["31.5", -102], "": [1, 2], "4-1": [1.5, "2"]}'),
        (1, "a", '{"1": [30.25, "-101.5"], "2": ["N/A", "1"], "3": [1], "5": "[1, 2]", "6": null, "7": ["1e3", " 2"], "8": [1, 2, 3]}'),
        (3, "c", "[1, 2]"), (4, "d", None), (5, "e", "not json")], "doc_id long, path string, text string")
    assert spark_rows(legacy.import_coordinate_index(docs)) == [
        ("1", 30.25, -101.5, 1), ("2", 31.5, -102.0, 2), ("4-1", 1.5, 2.0, 2)]
