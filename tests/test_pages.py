"""Extraction from captured pages, on hand-built pages with awkward rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import captures, month_row, report, table
from leasekit.functions.html import elements
from leasekit.functions.text import month_index
from leasekit.operators import enrich, pages


def test_classify_rules_per_kind(spark):
    caps = captures(spark, [
        {"kind": "search", "error": "timeout"},
        {"kind": "search", "alert_text": "Lease name cannot be less than 3 characters", "body": "Session Timed Out"},
        {"kind": "search", "body": "<p>Session Timed Out</p>"},
        {"kind": "search", "body": "No Matches Found"},
        {"kind": "production", "alert_text": "Lease INVALID"},
        {"kind": "production", "body": "No Data Found"},
        {"kind": "production", "body": None},
        {"kind": "wellbore", "body": "<title>Login page</title>"},
        {"kind": "wellbore", "body": "No results found"},
        {"kind": "gis", "error": "boom"},
        {"kind": "land", "body": "session timed out"},
    ])
    got = [r.outcome for r in pages.classify_captures(caps).orderBy("capture_id").collect()]
    assert got == ["retry", "empty", "retry", "empty", "empty", "empty", "data", "failed", "empty",
                   "failed", "data"]


def test_production_rows_coerce_and_keep_repeats(spark):
    body = report([
        "<tr><th>Month</th><th>Gas</th></tr>",
        month_row("Jan 2020", "1,234", "NO RPT", "", "7"),
        month_row("Feb 2020", "1", "2", "3"),                    # three cells: dropped
        month_row("Mar 2020", "<b>9</b>", "1", "2", "3", "4"),   # nested markup: later cells shift left
        month_row("Jan 2020", " 5 ", "6", "7.5", "8"),           # the same month again
        month_row("Sept 2020", "1", "2", "3", "4"),              # not a month name
    ])
    caps = captures(spark, [{"kind": "production", "district": "7C", "lease_number": "00022", "body": body},
                            {"kind": "production", "error": "net", "body": body}])
    got = pages.production_rows(caps).orderBy("row_pos").collect()
    assert [(r.capture_id, r.row_pos, r.period) for r in got] == [
        (1, 0, dt.date(2020, 1, 1)), (1, 1, dt.date(2020, 3, 1)), (1, 2, dt.date(2020, 1, 1))]
    first, shifted, again = got
    assert (first.gas_production, first.gas_disposition, first.oil_production, first.oil_disposition) == \
        (1234.0, 0.0, 0.0, 7.0)
    assert first.volumes_coerced and not again.volumes_coerced
    assert (shifted.gas_production, shifted.n_cells) == (1.0, 4)
    assert again.oil_production == 7.5


def test_carry_operator_first_wide_row_wins(spark):
    body = report([
        month_row("Jan 2020", "1", "1", "1", "1"),
        month_row("Feb 2020", "1", "1", "1", "1", "ACME, OIL CO", "123", "WILDCAT", "12345678"),
        month_row("Mar 2020", "1", "1", "1", "1", "OTHER CO", "999", "ELSE", "87654321"),
    ])
    narrow = report([month_row("Jan 2020", "1", "1", "1", "1", "12345", "FIELD A")])
    caps = captures(spark, [{"kind": "production", "body": body}, {"kind": "production", "body": narrow}])
    got = {(r.capture_id, r.row_pos): (r.operator, r.operator_no, r.field, r.field_no)
           for r in pages.carry_operator(caps).collect()}
    assert got[(1, 0)] == (None, None, None, None)
    assert got[(1, 1)] == ("ACME OIL CO", "123", "WILDCAT", "12345678")
    assert got[(1, 2)] == ("ACME OIL CO", "123", "WILDCAT", "12345678")
    # six cells: operator and field only; a numeric name counts as absent
    assert got[(2, 0)] == (None, None, "FIELD A", None)


def test_report_header_pieces(spark):
    caps = captures(spark, [
        {"kind": "production", "body": report([], "Lease Name: SMITH A , Lease No: 162326, Well No: 5H <br>District 7C")},
        {"kind": "production", "body": report([], "Lease Name: NO COMMA Lease No: 7, Well No:\nX <br>District 8A")},
    ])
    got = {r.capture_id: (r.name, r.lease_number, r.well_number, r.district)
           for r in pages.report_headers(caps).collect()}
    assert got[1] == ("SMITH A", "162326", "5", "7C")
    # the name runs to the next comma, wherever it is; the well number must be on its line
    assert got[2] == ("NO COMMA Lease No: 7", "7", None, "8A")


def test_search_hits_fall_back_to_display_text_only_without_options(spark):
    options = ('<select><option value="000123^0^  ALPHA UNIT ^1^O^2^7C^3^x">a</option>'
               '<option value="0000^0^BETA^1^G^2^08^3^y">b</option></select> (09-555):GAMMA')
    display = "<div>(7B-0042):DELTA 2</div><div>(01-9):EPS</div>"
    caps = captures(spark, [{"kind": "search", "pattern": "ALP", "body": options},
                            {"kind": "search", "pattern": "DEL", "body": display},
                            {"kind": "search", "pattern": "X", "body": options, "alert_text": "x"}])
    got = [(r.capture_id, r.position, r.lease_number, r.district, r.name, r.well_type)
           for r in pages.search_hits(caps).orderBy("capture_id", "position").collect()]
    assert got == [(1, 0, "123", "7C", "ALPHA UNIT", "Oil"), (1, 1, "0", "08", "BETA", "Gas"),
                   (2, 0, "42", "7B", "DELTA 2", "Unknown"), (2, 1, "9", "01", "EPS", "Unknown")]


def test_roster_lines(spark):
    text = "\n".join([
        "OIL LEASES AND GAS WELLS BY DISTRICT",
        "  OIL 00123 SMITH UNIT 12345678 SPRABERRY TREND 317 MARTIN  ",
        "GAS 77 JONES 1234567 SHORT FIELD 1 ANDREWS",
        "GASOLINE 5 X 12345678 F 1 C",
        "GAS 0456 BIG A B 87654321 FIELD X 3 REEVES COUNTY",
    ])
    caps = captures(spark, [{"kind": "roster", "district": "08", "body_text": text}])
    got = [tuple(r) for r in pages.roster_leases(caps).orderBy("line_no").drop("capture_id").collect()]
    assert got == [
        (2, "00123", "08", "SMITH UNIT", "Oil", "12345678", "SPRABERRY TREND", "317", "MARTIN"),
        (5, "0456", "08", "BIG A B", "Gas", "87654321", "FIELD X", "3", "REEVES COUNTY")]
    stripped = pages.roster_leases(caps, strip_zeros_=True).orderBy("line_no").collect()
    assert [r.lease_number for r in stripped] == ["123", "456"]


def test_district_links_stop_at_first_repeat(spark):
    body = ('<a href="/m/d01.pdf">District 1</a><a href="/m/d7c.PDF">district 7c</a>'
            '<a href="/m/readme.txt">District 2</a><a href="https://h.test/d02.pdf">District 02</a>'
            '<a href="/m/old01.pdf">District 01</a><a href="/m/d03.pdf">District 3</a>')
    caps = captures(spark, [{"kind": "landing", "url": "https://records.test/maps/index", "body": body}])
    got = [(r.district, r.url) for r in pages.latest_district_links(caps).collect()]
    assert got == [("01", "https://records.test/m/d01.pdf"), ("7C", "https://records.test/m/d7c.PDF"),
                   ("02", "https://h.test/d02.pdf")]


def test_lookup_pages(spark):
    caps = captures(spark, [
        {"kind": "wellbore", "district": "01", "lease_number": "007",
         "body": '<a href="x.do?apiNo=1">x</a><a href="leaseDetailAction.do?a=1&apiNo=00120296">1</a>'
                 '<a href="leaseDetailAction.do?apiNo=2">2</a>'},
        {"kind": "lease_detail", "district": "01", "lease_number": "7",
         "body": 'Current Operator Number: <strong id="a">100613</strong> Current Operator Name: '
                 '<strong id="b"> SMITH &amp; SONS, INC. </strong>'},
        {"kind": "lease_detail", "district": "01", "lease_number": "8",
         "body": 'Current Operator Name: <strong>ONLY NAME</strong>'},
        {"kind": "gis", "district": "02", "lease_number": "9",
         "body": "<th>GIS LAT (NAD83)</th><td>31.5</td><th>GIS LONG (NAD83)</th><td>N/A</td>"
                 "<th>GIS LAT (NAD27)</th><td>31.4</td><th>GIS LONG (NAD27)</th><td>-101.2</td>"},
        {"kind": "land", "api_number": "42003", "body": "lat/lon:\n 31.25 / -102.5 (NAD27)"},
        {"kind": "land", "api_number": "42004", "body": "Lat/Lon: unknown, later 31.0 / -101.0"},
    ])
    assert [tuple(r) for r in pages.wellbore_ids(caps).collect()] == [(1, "01/7", "00120296")]
    assert [tuple(r) for r in pages.current_operators(caps).collect()] == [(2, "01/7", "SMITH & SONS, INC.", "100613")]
    assert [tuple(r) for r in pages.gis_coordinates(caps).collect()] == [(4, "02/9", 31.4, -101.2, "NAD27")]
    assert [tuple(r) for r in pages.land_coordinates(caps).collect()] == [(5, "42003", 31.25, -102.5, "NAD27")]


def test_county_cell_then_text_fallback(spark):
    counties = table(spark, "counties", [("ANDREWS", "003"), ("MARTIN", "317"), ("LA SALLE", "283"),
                                         ("REEVES", "389")])
    caps = captures(spark, [
        {"kind": "county", "district": "08", "lease_number": "1",
         "body": "<td>NOT A COUNTY</td><td>5</td><td>MARTIN</td><td>7</td>", "body_text": "REEVES 12"},
        {"kind": "county", "district": "08", "lease_number": "2",
         "body": "<td>ANDREWS</td><td>1,234</td>", "body_text": ""},
        {"kind": "county", "district": "08", "lease_number": "2",
         "body": "<p>none</p>", "body_text": "LA SALLE 7 and ANDREWS,3"},
    ])
    got = {r.lease_key: (r.county, r.fips) for r in enrich.lease_counties(caps, counties).collect()}
    # page 1: the first cell pair is no county, so the text decides; lease 2: the latest page wins
    assert got == {"08/1": ("REEVES", "389"), "08/2": ("ANDREWS", "003")}


def test_search_values_with_further_fields_and_displayed_leases(spark):
    longer = '<option value="007^0^SEVEN ^1^O^2^7C^3^X^4^Y">a</option><option value="8^0^EIGHT^1^G^2^01^3^">b</option>'
    broken = '<option value="7^01^SEVEN^^O^2^7C^3^X">a</option>'                  # markers at the wrong places
    shown = "((08-0012):UNIT 7\n(3B-9):b (08-1-2):NO (AB-1):NO (08-5) :NO (08-6):LAST, more"
    caps = captures(spark, [{"kind": "search", "pattern": "P", "body": body} for body in (longer, broken + "(01-3):X", shown)])
    got = [tuple(r)[:2] + tuple(r)[3:] for r in pages.search_hits(caps).orderBy("capture_id", "position").collect()]
    assert got == [(1, 0, "7", "7C", "SEVEN", "Oil"), (1, 1, "8", "01", "EIGHT", "Gas"), (2, 0, "3", "01", "X", "Unknown"),
                   (3, 0, "12", "08", "UNIT 7", "Unknown"), (3, 1, "9", "3B", "", "Unknown"), (3, 2, "6", "08", "LAST", "Unknown")]


def test_header_district_is_the_first_code_after_the_word(spark):
    headers = ["Lease Name: A, District: x District08 District \n 7C District 01", "Lease Name: A, District", "Lease Name: A, 08"]
    caps = captures(spark, [{"kind": "production", "body": h} for h in headers])
    assert [r.district for r in pages.report_headers(caps).orderBy("capture_id").collect()] == ["7C", None, None]


def test_parts_of_a_page_are_cut_once(spark):
    texts = ["<td>a</td><td x='1'>b</td><tdx>c</td><td>open", "a</td>", "<td></td>", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(elements(F.col("t"), "td").alias("cells"))
    assert [r.cells for r in df.collect()] == [["a", "b"], [], [""], [], None]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and plan.count("substring_index(") == 1


def test_months_are_numbered_by_their_exact_names(spark):
    df = spark.createDataFrame([(n,) for n in ["Jan", "Jun", "Dec", "dec", "", None]], "n string").select(month_index("n").alias("m"))
    assert df.schema["m"].dataType.simpleString() == "int" and [r.m for r in df.collect()] == [1, 6, 12, None, None, None]
