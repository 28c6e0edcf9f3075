"""Small hand-made cases for parsing, reruns and identity groups."""

from __future__ import annotations

import datetime as dt

from leasekit import schemas
from leasekit.operators.components import connected_components
from leasekit.operators.pages import production_rows
from leasekit.sources.csv_io import read_leases


def _report(spark, *rows):
    # Invented report rows in the shape of a captured page.
    body = "<table>" + "".join(f"<tr>{r}</tr>" for r in rows) + "</table>"
    schema = schemas.CAPTURES
    values = {"capture_id": 1, "kind": "production", "request_key": "r", "attempt": 1, "body": body,
              "fetched_at": dt.datetime(2025, 1, 1)}
    return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)


def test_month_cells_may_hold_more_than_the_label(spark):
    figures = "<td>1,000</td><td>2</td><td>3</td><td>4</td>"
    found = production_rows(_report(
        spark,
        f"<td><strong>Jan 2020</strong></td>{figures}",
        f"<td class='m'> <strong>Feb 2020</strong>&nbsp;</td>{figures}",
        f"<td><strong>Total</strong></td><td><strong>Mar 2020</strong></td>{figures}",
        f"<td><strong>Sum 2020</strong></td>{figures}",
        "<td><strong>Apr 2020</strong></td><td>1</td><td><b>2</b></td><td>3</td><td>4</td>")).collect()
    assert [(r.period.month, r.gas_production, r.oil_disposition, r.n_cells) for r in found] == [
        (1, 1000.0, 4.0, 4), (2, 1000.0, 4.0, 4), (3, 1000.0, 4.0, 4)]


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(1, 1500)] + [(3000, 2999), (3000, 3000), (2999, 3000), (None, 5), (7000, 7000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 1501)} | {2999: 2999, 3000: 2999, 7000: 7000}


def test_no_edges_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_catalog_files_are_read_by_their_own_header(spark, scratch_dir):
    for name, text in (("a.csv", "lease_number,district,name,well_type\n1,08,AAA,Oil\n"),
                       ("b.csv", "name,well_type,lease_number,district\nBBB,Gas,2,09\n")):
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    rows = read_leases(spark, f"{scratch_dir}/*.csv").orderBy("lease_number").collect()
    assert [(r.lease_number, r.district, r.name, r.well_type, r.line_no) for r in rows] == [
        ("1", "08", "AAA", "Oil", 1), ("2", "09", "BBB", "Gas", 1)]


def test_every_column_of_a_wide_file_is_found(spark, scratch_dir):
    names = [f"c{i}" for i in range(96)] + ["lease_number", "district", "name", "well_type"]
    for file, header in (("wide", names), ("narrow", names[-4:])):
        with open(f"{scratch_dir}/{file}.csv", "w") as out:
            out.write("\n".join([",".join(header), ",".join(["x"] * (len(header) - 4) + ["007", "01", file, "Oil"])]))
    rows = read_leases(spark, f"{scratch_dir}/*.csv").orderBy("name").collect()
    assert [tuple(r)[:4] for r in rows] == [("007", "01", "narrow", "Oil"), ("007", "01", "wide", "Oil")]
