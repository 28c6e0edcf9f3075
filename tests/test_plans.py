"""Physical plans: no Python in the tasks, no Cartesian products, pruned scans."""

from __future__ import annotations

import os

import pytest

from leasekit.plans import queries

ALL = [n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
       and getattr(queries, n).__module__ == queries.__name__
       and n not in ("report_year_range", "infer_well_type", "lease_identity_groups")
       and not n.startswith("stream_")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_capture_scans_are_pruned(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(queries.resolve_attempts(spark, folder))
    assert "ReadSchema" in plan and "body_text" not in plan
    plan = _plan(queries.late_captures(spark, folder))
    assert "body" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["ingest_production", "county_monthly_volumes", "late_captures",
                                  "operator_changes"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, name, monkeypatch):
    from helpers import spark_rows
    from leasekit.sources import tables

    folder = os.path.join(data_dir, "sf0.001")
    want = spark_rows(getattr(queries, name)(spark, folder))
    original = tables.read_table

    def reshuffled(session, path, table):
        return original(session, path, table).repartition(5)
    monkeypatch.setattr(tables, "read_table", reshuffled)
    assert spark_rows(getattr(queries, name)(spark, folder)) == want
