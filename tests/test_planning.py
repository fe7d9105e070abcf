"""Planning jobs keep their invariants on real rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from chainyard.plans import planning


def _feeds(spark, folder):
    return (spark.read.parquet(f"{folder}/aug_feed.parquet"), spark.read.parquet(f"{folder}/po_feed.parquet"),
            spark.read.parquet(f"{folder}/warehouse_list.parquet"))


def test_routes_cover_each_open_shipment_once(spark, sf001):
    aug, _, wl = _feeds(spark, sf001)
    plan = planning.route_plan(aug, wl, stops_per_route=3).cache()
    rows = plan.collect()
    assert len({r["shipment_id"] for r in rows}) == len(rows) > 0
    groups = {}
    for r in rows:
        key = (r["warehouse_id"], r["shipping_carrier"], r["dispatch_date"])
        groups.setdefault(key, []).append(r)
    for stops in groups.values():
        assert max(s["route_no"] for s in stops) == math.ceil(len(stops) / 3)
        assert all(1 <= s["stop_seq"] <= 3 for s in stops)
        for route in {s["route_no"] for s in stops}:
            members = [s for s in stops if s["route_no"] == route]
            assert members[0]["route_km"] >= sum(s["leg_km"] for s in members) - 1e-6


def test_replenishment_quantities(spark, sf001):
    aug, pos, _ = _feeds(spark, sf001)
    plan = planning.replenishment_policy(aug, pos).cache()
    pairs = (aug.filter("warehouse_id IS NOT NULL AND sku_id IS NOT NULL AND stock_available IS NOT NULL")
             .select("warehouse_id", "sku_id").distinct().count())
    assert plan.count() == pairs
    assert plan.filter((F.col("order_qty") < 0) | (F.col("reorder_point") < F.col("safety_stock"))).count() == 0
    due = plan.filter(F.col("stock_position") <= F.col("reorder_point"))
    assert due.filter(F.col("order_qty") <= 0).count() == 0 or due.count() == 0


def test_vendor_alerts_exceed_thresholds(spark, sf001):
    aug, pos, _ = _feeds(spark, sf001)
    for r in planning.vendor_risk_alerts(aug, pos).collect():
        assert r["observations"] >= 20
        if r["alert"] == "on_time":
            assert r["metric"] < r["threshold"]
        else:
            assert r["metric"] > r["threshold"]
