"""Reports, attempts, checks and rebuilds, each against a result written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import captures, page, table, volumes
from helpers import spark_rows
from leasekit.operators import attempts, reports
from leasekit.sources import legacy

JAN, FEB, NEXT_FEB = dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2021, 2, 1)


def same(df, rows: list[tuple]) -> bool:
    return spark_rows(df) == sorted(rows, key=repr)


@pytest.fixture(scope="module")
def caps(spark):
    """Lease 1 with a revised month, lease 2 with a month listed twice and an idle one, and a page without a lease."""
    return captures(spark, [
        page("1", volumes("Jan 2020", 10, 1, "ALPHA", "11", "F", "1"), volumes("Feb 2020", 20, 2)),
        page("1", volumes("Jan 2020", 12, 1, "ALPHA", "11", "F", "1")),
        page("02", volumes("Jan 2020", 5, 0, "BETA", "22", "F", "1"), volumes("Jan 2020", 5, 0), volumes("Feb 2021", 0, 0)),
        page(None, volumes("Jan 2020", 7, 7))])


def test_county_volumes_use_the_latest_figures(spark, caps):
    saved = table(spark, "lease_metadata", [("01/1", "MARTIN", None, None, None, None, None, None)])
    assert same(reports.county_monthly_volumes(caps, saved), [
        ("MARTIN", JAN, 1, 12.0, 0.0, 1.0, 0.0), ("MARTIN", FEB, 1, 20.0, 0.0, 2.0, 0.0),
        (None, JAN, 1, 12.0, 0.0, 7.0, 0.0), (None, NEXT_FEB, 1, 0.0, 0.0, 0.0, 0.0)])


def test_top_operators(caps):
    first = [(2020, 1, "ALPHA", 32.0, 3.0, 1), (2021, 1, "BETA", 0.0, 0.0, 1)]
    assert same(reports.top_operators_by_year(caps, top=1), first)
    assert same(reports.top_operators_by_year(caps), [*first, (2020, 2, "BETA", 5.0, 0.0, 1)])


def test_revisions_and_repeated_months(caps):
    assert same(reports.volume_revisions(caps), [("01/1", JAN, 2, 2, 10.0, 12.0)])
    assert same(reports.duplicate_report_months(caps), [(3, "req3", JAN, 2, True)])


def test_activity_and_trend(caps):
    assert same(reports.lease_activity_summary(caps), [
        ("01/1", JAN, FEB, 2, 0, 32.0, 3.0), ("01/2", JAN, NEXT_FEB, 2, 1, 5.0, 0.0), (None, JAN, JAN, 1, 0, 7.0, 7.0)])
    assert same(reports.district_yearly_trend(caps), [
        ("01", 2020, 2, 44.0, 10.0, None, None), ("01", 2021, 1, 0.0, 0.0, -44.0, -10.0)])


def test_attempts_beyond_the_limit_decide_nothing(spark):
    def tries(key: str, kind: str, *errors: str | None) -> list[dict]:
        return [{"request_key": key, "kind": kind, "attempt": n, "error": e, "body": "x"} for n, e in enumerate(errors, 1)]

    rows = [*tries("a", "production", "e", "e", None), *tries("b", "production", "e"),
            *tries("c", "search", "e", "e", None), *tries("d", "land", "e")]
    assert same(attempts.resolve_attempts(captures(spark, rows)), [
        ("a", "production", "skip", None, 2), ("b", "production", "retry", None, 1),
        ("c", "search", "data", 7, 3), ("d", "land", "failed", 8, 1)])


def test_every_reason_for_quarantine(spark):
    rows = [{"kind": "other", "body": "x"}, {"kind": "landing", "attempt": 0, "body": "x"},
            {"kind": "search", "district": "01", "body": "x"}, {"kind": "landing"}, {"kind": "landing", "error": "timeout"}]
    assert same(reports.quarantine_bad_captures(captures(spark, rows)), [
        (1, "other", "req1", "bad_kind"), (2, "landing", "req2", "bad_attempt"),
        (3, "search", "req3", "missing_request"), (4, "landing", "req4", "no_content")])


def test_map_pages_that_disagree(spark):
    def gis(number: str, lat: str) -> dict:
        return {"kind": "gis", "district": "01", "lease_number": number,
                "body": f"<th>GIS LAT (NAD83)</th><td>{lat}</td><th>GIS LONG (NAD83)</th><td>-101.0</td>"}

    pages = captures(spark, [gis("1", "31.0"), gis("1", "31.5"), gis("2", "31.0"), gis("2", "31.0"), gis("3", "9.0")])
    assert same(reports.location_conflicts(pages), [("01/1", 2, 0.5, 0.0, ("NAD83",))])


def test_text_that_looks_like_a_list_holds_no_months(spark):
    text = r'{"leases": {"01/1": {"2020": "[\"Jan\"]", "2021": ["Jan", "Sept", 3], "_county": "MARTIN"}}}'
    docs = table(spark, "state_docs", [(1, "lease_state", "a.json", text)])
    assert same(legacy.import_legacy_months(docs, table(spark, "month_masks", [])), [("01/1", 2021, 1)])
