"""Plan shape: no Python in the hot path, filters and columns pushed into the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from chainyard import jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["vendor_po_extract", "load_audit", "shipment_timeline", "vendor_performance",
                                  "key_collisions", "weekly_demand", "out_of_order_shipment_rows"])
def test_no_python_udfs(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_distance_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(jobs.shipment_distance_km(spark, sf001))
    assert "PushedFilters: [IsNotNull(origin_lat)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "supplier_name" not in scan and "origin_lat" in scan


def test_keep_first_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.reorder_alerts(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
