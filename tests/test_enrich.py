"""Enrichment and saved state: well ids, metadata upserts, lookups needed, legacy imports."""

from __future__ import annotations

import json

from builders import captures, month_row, report, table
from leasekit.operators import enrich
from leasekit.sources import legacy

COUNTIES = [("ANDREWS", "003"), ("LA SALLE", "283"), ("MARTIN", "311")]


def test_api_number_documented_example_and_padding(spark):
    counties = table(spark, "counties", COUNTIES)
    meta = table(spark, "lease_metadata", [("7C/22", "martin", None, None, None, None, None, None),
                                           ("7C/23", "NOWHERE", None, None, None, None, None, None)])
    caps = captures(spark, [
        {"kind": "production", "district": "7C", "lease_number": "0022",
         "body": report([], "Lease Name: SMITH, Lease No: 162326, Well No: 5 <br>District 7C")},
        {"kind": "production", "district": "7C", "lease_number": "22",
         "body": report([], "Lease Name: SMITH, Lease No: 1234567, Well No: 123 <br>District 7C")},
        {"kind": "production", "district": "7C", "lease_number": "22", "body": "Lease Name: X, no numbers"},
        {"kind": "production", "district": "7C", "lease_number": "23", "body": "Lease Name: Y, Lease No: 1"},
    ])
    got = {r.capture_id: (r.lease_key, r.county, r.api_number)
           for r in enrich.with_api_number(caps, counties, meta).collect()}
    assert got[1] == ("7C/22", "MARTIN", "4231116232605")
    assert got[2][2] == "423111234567123"
    assert got[3][2] == "4231100000000"
    assert got[4] == ("7C/23", "NOWHERE", None)


def test_upsert_last_write_wins_per_group(spark):
    counties = table(spark, "counties", COUNTIES)
    meta = table(spark, "lease_metadata", [("01/1", "ANDREWS", "111", "OLD OP", "9", 1.0, 2.0, "NAD83"),
                                           ("01/2", None, None, None, None, None, None, None)])
    caps = captures(spark, [
        {"kind": "county", "district": "01", "lease_number": "001", "body": "<td>MARTIN</td><td>5</td>"},
        {"kind": "lease_detail", "district": "01", "lease_number": "1",
         "body": 'Current Operator Number: <strong>77</strong> Current Operator Name: <strong>NEW OP</strong>'},
        {"kind": "lease_detail", "district": "01", "lease_number": "1", "body": "no operator here"},
        {"kind": "gis", "district": "01", "lease_number": "3",
         "body": "<th>GIS LAT (NAD27)</th><td>30.5</td><th>GIS LONG (NAD27)</th><td>-100.5</td>"},
        {"kind": "county", "district": "01", "lease_number": "1", "body": "<td>LA SALLE</td><td>1,000</td>"},
    ])
    got = {r.lease_key: tuple(r)[1:] for r in enrich.upsert_metadata(meta, caps, counties).collect()}
    assert got["01/1"] == ("LA SALLE", "111", "NEW OP", "77", 1.0, 2.0, "NAD83")
    assert got["01/2"] == (None,) * 7
    assert got["01/3"] == (None, None, None, None, 30.5, -100.5, "NAD27")


def test_pending_lookups_decide_each_need(spark):
    meta = table(spark, "lease_metadata", [("01/1", "ANDREWS", None, "OP", "1", None, 2.0, None),
                                           ("01/2", "ANDREWS", "5", None, None, 1.0, 2.0, "NAD83")])
    wide = report([month_row("Jan 2020", "1", "1", "1", "1", "PAGE OP", "FIELD")])
    narrow = report([month_row("Jan 2020", "1", "1", "1", "1")])
    caps = captures(spark, [
        {"kind": "production", "district": "01", "lease_number": "1", "body": narrow},
        {"kind": "production", "district": "01", "lease_number": "2", "body": wide},
        {"kind": "production", "district": "01", "lease_number": "3", "body": narrow},
        {"kind": "production", "district": "01", "lease_number": "4", "body": "no rows"},
    ])
    got = {r.lease_key: tuple(r)[1:] for r in enrich.pending_lookups(caps, meta).collect()}
    assert got == {"01/1": (False, False, True, True), "01/3": (True, True, True, True)}


def test_page_operator_first_else_metadata_pair(spark):
    meta = table(spark, "lease_metadata", [("01/1", "ANDREWS", None, "SAVED OP", "42", 1.0, 2.0, "NAD27")])
    body = report([month_row("Jan 2020", "1", "1", "1", "1"),
                   month_row("Feb 2020", "1", "1", "1", "1", "PAGE OP", "FIELD")])
    caps = captures(spark, [{"kind": "production", "district": "01", "lease_number": "1", "well_type": "Oil",
                             "body": body}])
    got = {r.row_pos: (r.county, r.latitude, r.datum, r.well_type, r.operator, r.operator_no)
           for r in enrich.with_lease_metadata(caps, meta).collect()}
    assert got[0] == ("ANDREWS", 1.0, "NAD27", "Oil", "SAVED OP", "42")
    assert got[1] == ("ANDREWS", 1.0, "NAD27", "Oil", "PAGE OP", None)


def _docs(spark, docs):
    return table(spark, "state_docs", [(i, k, f"/state/{i}.json", json.dumps(d, indent=2))
                                       for i, (k, d) in enumerate(docs, start=1)])


def test_legacy_imports(spark):
    docs = _docs(spark, [
        ("lease_state", {"leases": {
            "01/1": {"_county": "ANDREWS", "_lat": 31.5, "_lon": -102.0, "2020": ["Jan", "Sept", "jan", "Mar"],
                     "2021": [], "2022": "Jan", "20x0": ["Feb"]},
            "01/2": {"_operator_no": "5", "2019": ["Dec"]}}}),
        ("lease_state", {"leases": {"01/1": {"_api_id": "999", "2020": ["Feb"], "2023": ["Jun"]}}}),
        ("search_state", {"01": ["ABC", "abc ", 5, ["X"]], "7C": "ABC", "02": ["ABC", "ABC"]}),
    ])
    empty_meta = table(spark, "lease_metadata", [])
    meta = {r.lease_key: tuple(r)[1:] for r in legacy.import_legacy_metadata(docs, empty_meta).collect()}
    assert meta == {"01/1": ("ANDREWS", None, None, None, 31.5, -102.0, None)}
    saved = table(spark, "lease_metadata", [("9/9", None, None, None, None, None, None, None)])
    assert [r.lease_key for r in legacy.import_legacy_metadata(docs, saved).collect()] == ["9/9"]
    masks = table(spark, "month_masks", [("01/1", 2023, 1)])
    months = {(r.lease_key, r.year): r.month_mask for r in legacy.import_legacy_months(docs, masks).collect()}
    assert months == {("01/1", 2020): 0b101, ("01/2", 2019): 1 << 11, ("01/1", 2023): 1}
    assert legacy.migrate_legacy_state(docs, saved, masks).count() == 1
    searches = {tuple(r) for r in legacy.import_search_state(docs).collect()}
    assert searches == {("01", "ABC"), ("01", "abc "), ("02", "ABC")}


def test_api_csv_keeps_file_then_line_order(spark, scratch_dir):
    from leasekit.sources import csv_io, tables

    # two made-up well lists; file name, then line, gives the input order
    with open(f"{scratch_dir}/b.csv", "w") as fh:
        fh.write("api_number,note\n 42-003-1 ,x\n,blank\n")
    with open(f"{scratch_dir}/a.csv", "w") as fh:
        fh.write("api_number,note\n0042,y\n0042,z\n")
    listed = csv_io.read_api_csv(spark, f"{scratch_dir}/*.csv")
    got = [r.api_number for r in csv_io.read_api_list(listed).orderBy("seq").collect()]
    assert got == ["0042", "0042", "420031"]
    empty = tables.load_coordinate_index(spark, f"{scratch_dir}/no-index")
    assert empty.count() == 0 and empty.columns == ["api_number", "latitude", "longitude", "row_no"]
