"""Jobs that write: incremental ingest, CSV export and the capture streams across restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

from builders import captures, month_row, report, table

COUNTIES = [("ANDREWS", "003"), ("MARTIN", "311")]


def _report_captures(spark):
    first = report([month_row("Jan 2020", "1,000", "900", "10", "9", "ACME OIL", "12", "FIELD", "12345678"),
                    month_row("Feb 2020", "NO RPT", "1", "2", "3"),
                    month_row("Jan 2020", "5", "5", "5", "5")],
                   "Lease Name: SMITH, Lease No: 162326, Well No: 5 <br>District 7C")
    second = report([month_row("Feb 2020", "7", "7", "7", "7"), month_row("Mar 2020", "8", "8", "8", "8")],
                    "Lease Name: SMITH, Lease No: 162326, Well No: 5 <br>District 7C")
    return captures(spark, [
        {"kind": "production", "district": "7C", "lease_number": "162326", "well_type": "Unknown",
         "request_key": "p1", "attempt": 1, "error": "net"},
        {"kind": "production", "district": "7C", "lease_number": "162326", "well_type": "Unknown",
         "request_key": "p1", "attempt": 2, "body": first},
        {"kind": "production", "district": "7C", "lease_number": "162326", "well_type": "Oil",
         "request_key": "p2", "attempt": 1, "body": second},
        {"kind": "county", "district": "7C", "lease_number": "162326", "request_key": "c1",
         "body": "<td>MARTIN</td><td>7</td>"},
    ])


def _write_parts(spark, caps, folder, parts):
    ids = [r.capture_id for r in caps.select("capture_id").orderBy("capture_id").collect()]
    size = -(-len(ids) // parts)
    for i in range(parts):
        chunk = ids[i * size:(i + 1) * size]
        caps.filter(caps.capture_id.isin(chunk)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_discovery_quarantine_index_lookup_and_migration_jobs(spark, scratch_dir):
    from leasekit.plans import jobs

    page = '<option value="5^0^FIVE^1^O^2^7C^3^x">y</option>'
    caps = captures(spark, [
        {"kind": "search", "district": "7C", "pattern": "FIV", "request_key": "s1", "body": page},
        {"kind": "search", "district": "7C", "pattern": "SIX", "request_key": "s2", "error": "down"},
        {"kind": "bogus", "request_key": "x"},
        {"kind": "land", "request_key": "l1", "api_number": "42003000010000", "body": "Lat/Lon: 30.0 / -101.0"},
    ])
    existing = table(spark, "leases", [("22", "7C", "OLD", "Oil", "a.csv", 1)])
    done = table(spark, "searches_done", [("01", "ABC")])
    run = jobs.run_discovery(spark, caps, existing, done, f"{scratch_dir}/disc", 1)
    assert [tuple(r) for r in run.catalog.collect()] == [("22", "7C", "OLD", "Oil"), ("5", "7C", "FIVE", "Oil")]
    assert {tuple(r) for r in run.done.collect()} == {("01", "ABC"), ("7C", "FIV")}
    valid = jobs.quarantine_captures(spark, caps, f"{scratch_dir}/bad")
    assert valid.count() == 3
    assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == ["bad_kind"]
    disclosures = table(spark, "disclosures", [(1, "00000000000077", "1.0", "2.0", None, None, None)])
    index = jobs.save_coordinate_index(spark, disclosures, f"{scratch_dir}/index")
    assert index.count() == 1
    api_list = table(spark, "api_list", [(1, "42003000010000"), (2, "77")])
    located = jobs.run_lookup(spark, api_list, caps, f"{scratch_dir}/index", f"{scratch_dir}/loc")
    assert [tuple(r) for r in located.collect()] == [("42003000010000", "30.0", "-101.0", "NAD83", "university_lands"),
                                                     ("77", "1.0", "2.0", "WGS84", "fracfocus")]
    docs = table(spark, "state_docs", [(1, "lease_state", "/s.json", '{"leases": {"01/1": {"_county": "A", "2020": ["Jan"]}}}')])
    meta, masks = jobs.migrate_legacy(spark, docs, table(spark, "lease_metadata", []), table(spark, "month_masks", []),
                                      f"{scratch_dir}/migrated")
    assert [(r.lease_key, r.county) for r in meta.collect()] == [("01/1", "A")]
    assert [tuple(r) for r in masks.collect()] == [("01/1", 2020, 1)]
