"""Forecasts on held-out months, and type curves against plain dictionaries."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import defaultdict

import pytest

from builders import captures, counted, page, table, volumes
from leasekit.operators import model, outlook
from leasekit.plans import queries

FIGURES = "lease_key string, period date, gas_production double, oil_production double"


def _month(n: int) -> dt.date:
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


def test_forecasts_beat_the_last_month_on_held_out_years(spark, data_dir):
    rows = queries.production_forecast(spark, os.path.join(data_dir, "sf0.01")).collect()
    latest = queries.reports.latest_figures(queries.Tables(spark, os.path.join(data_dir, "sf0.01")).captures).collect()
    known = defaultdict(dict)
    for r in latest:
        known[r.lease_key][r.period] = r
    for product in ("gas", "oil"):
        errors = plain = 0.0
        for r in rows:
            newest = max(known[r.lease_key])
            start = newest.replace(year=newest.year - 1)
            if r[f"{product}_actual"] is not None and r.period <= newest:
                last = known[r.lease_key][max(p for p in known[r.lease_key] if p <= start)][f"{product}_production"]
                errors += abs(r[f"{product}_forecast"] - r[f"{product}_actual"])
                plain += abs(last - r[f"{product}_actual"])
        assert 0 < errors < 0.9 * plain


def test_the_test_year_stays_unseen(spark):
    months = [("01/1", _month(n), 100.0, 0.0) for n in range(20)] + [("01/2", _month(3), 5.0, -1.0)]
    changed = [(k, p, g * 9 if p > _month(7) else g, o) for k, p, g, o in months]
    first, second = ({(r.lease_key, r.period): r for r in outlook.production_forecast(spark.createDataFrame(rows, FIGURES)).collect()}
                     for rows in (months, changed))
    assert len(first) == 24 + 12 and {p for k, p in first if k == "01/2"} == {_month(n) for n in range(4, 16)}
    for (lease, period), row in first.items():
        assert row.gas_forecast == pytest.approx(100 if lease == "01/1" else 5) and row.oil_forecast == 0
        if lease == "01/1" and period <= _month(19):
            assert second[lease, period].gas_forecast == row.gas_forecast and row.gas_actual == 100


def test_type_curves_match_plain_dictionaries(spark):
    figures = [("01/1", 0, 0.0, 0.0), ("01/1", 1, 4.0, 0.0), ("01/1", 3, 0.0, 0.0), ("01/2", 5, 0.0, 2.0), ("01/2", 7, 8.0, 2.0),
               ("01/3", 2, 1.0, 1.0), ("01/4", 2, 0.0, 0.0)]
    leases = table(spark, "leases", [("02", "01", "B", "Gas", "b.csv", 1), ("2", "01", "B", "Oil", "a.csv", 9), ("001", "01", "A", "Oil", "a.csv", 1)])
    metadata = table(spark, "lease_metadata", [(f"01/{i}", "LAMB", None, None, None, None, None, None) for i in (1, 2)])
    latest = spark.createDataFrame([(k, _month(n), g, o) for k, n, g, o in figures], FIGURES)
    want = defaultdict(list)
    for lease, begin, kind in (("01/1", 1, ("LAMB", "Oil")), ("01/2", 5, ("LAMB", "Oil")), ("01/3", 2, (None, None))):
        for k, n, gas, oil in figures:
            if k == lease and n >= begin:
                want[(*kind, n - begin + 1)].append((gas, oil))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in outlook.type_curves(latest, leases, metadata).collect()}
    assert got == {k: (len(v), *[f([x[i] for x in v]) for i in (0, 1) for f in (statistics.mean, statistics.median)]) for k, v in want.items()}


def test_no_known_types_give_no_predictions(spark):
    assert model.infer_well_type(table(spark, "leases", []), captures(spark, [])).count() == 0


def test_reports_are_parsed_once_for_predictions(spark):
    # Invented reports: gas wells, oil wells and one lease of unknown type.
    pages = [page(str(i), volumes("Jan 2020", 900 * (i % 2), 900 * (1 - i % 2))) for i in range(1, 8)]
    leases = table(spark, "leases", [(str(i), "01", "X", "Unknown" if i == 7 else ("Oil", "Gas")[i % 2], "a.csv", i) for i in range(1, 8)])
    seen, rows = counted(captures(spark, pages))
    assert [r.predicted for r in model.infer_well_type(leases, seen).collect()] == ["Gas"]
    assert rows.value == len(pages)
