"""Small hand-built tables for unit tests.

Every page body, lease and operator name below is made up for the tests;
none comes from a real report.
"""

from __future__ import annotations

import datetime as dt

from leasekit import schemas

_T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def captures(spark, rows: list[dict]):
    """A captures table; missing fields are null, ids and times follow list order."""
    out = []
    for i, r in enumerate(rows, start=1):
        full = {f.name: None for f in schemas.CAPTURES.fields}
        full.update({"capture_id": i, "attempt": 1, "request_key": f"req{i}",
                     "fetched_at": _T0 + dt.timedelta(minutes=i)})
        full.update(r)
        out.append(tuple(full[f.name] for f in schemas.CAPTURES.fields))
    return spark.createDataFrame(out, schemas.CAPTURES)


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def report(rows: list[str], header: str = "Lease Name: TEST UNIT, Lease No: 00022, Well No: 5H <br>District 7C") -> str:
    """A production report page with the given table rows."""
    body = "\n".join(rows)
    return f'<html><body><div class="hdr">{header}</div><table>{body}</table></body></html>'


def month_row(label: str, *cells: str) -> str:
    tds = "".join(f"<td>{c}</td>" for c in cells)
    return f"<tr><td><strong>{label}</strong></td>{tds}</tr>"


def page(number: str | None, *rows: str, **fields) -> dict:
    return {"kind": "production", "district": "01", "lease_number": number, "body": report(list(rows)), **fields}


def volumes(label: str, gas: float, oil: float, *more: str) -> str:
    return month_row(label, str(gas), "0", str(oil), "0", *more)


def counted(df):
    """The table, and a counter of the rows that are read from it, each time that they are."""
    rows = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch
    return df.mapInArrow(count, df.schema), rows
