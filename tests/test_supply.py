"""Sourcing, transfers and demand drivers against plain versions. All rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from chainyard.plans.supply import demand_drivers, nearest_transfers, sourcing_plan, stock_transfer_plan
from tests.builders import aug, d, ts


def test_lines_go_to_the_cheapest_safe_vendor(spark):
    feed = aug(spark, [{"sku_id": s, "vendor_id": v, "manufacturing_costs": c} for s, v, c in [
        ("S1", "V1", 1.0), ("S1", "V2", 3.0), ("S1", "V2", 5.0), ("S1", "V3", 4.0), ("S1", None, 0.1), ("S1", "V4", -1.0),
        ("S2", "V1", 2.0), ("S2", "V9", 2.5)]])
    needs = spark.createDataFrame([("W1", "S1", 10.0), ("W2", "S1", 0.0), ("W1", "S2", 2.0), ("W1", "S3", 1.0), (None, None, 4.0)],
                                  "warehouse_id string, sku_id string, order_qty double")
    risky = spark.createDataFrame([("V1",), ("V9",), ("V1",), (None,)], "vendor_id string")
    got = {(r.warehouse_id, r.sku_id): tuple(r)[2:] for r in sourcing_plan(needs, feed, risky).collect()}
    assert got == {("W1", "S1"): (10.0, "V2", 4.0, False, 40.0), ("W1", "S2"): (2.0, "V1", 2.0, True, 4.0),
                   ("W1", "S3"): (1.0, None, None, None, None), (None, None): (4.0, None, None, None, None)}


def test_nearest_places_trade_first():
    km = np.array([[5.0, 1.0], [1.0, 9.0]])
    assert list(nearest_transfers(np.array([4, 3]), np.array([5, 2]), km)) == [(0, 1, 2), (1, 0, 3), (0, 0, 2)]


def test_transfers_use_the_latest_readings(spark):
    def row(w, stock, point, safety, day="2024-01-02"):
        return {"warehouse_id": w, "sku_id": "S", "stock_available": stock, "reorder_point": point, "safety_stock": safety, "event_timestamp": ts(day)}

    feed = aug(spark, [row("A", 50, 10, 5), row("A", 0, 10, 5, "2024-01-01"), row("B", 4, 10, 1), row("C", 0, 40, 0), row("X", 0, 9, 0),
                       row("D", 90, 10, None), row("E", 12, 10, 5)])
    depots = spark.createDataFrame([("A", 0.0, 0.0, 1), ("B", 0.0, 1.0, 1), ("C", 0.0, -3.0, 1), ("D", 0.0, 0.1, 1), ("E", 0.0, 0.1, 1)],
                                   "warehouse_id string, latitude double, longitude double, vehicle_capacity bigint")
    got = {(r.from_warehouse, r.to_warehouse): (r.units, r.distance_km) for r in stock_transfer_plan(feed, depots).collect()}
    assert got == {("A", "B"): (6, pytest.approx(111.1949, abs=1e-3)), ("A", "C"): (29, pytest.approx(333.5848, abs=1e-3))}
    assert stock_transfer_plan(feed.limit(0), depots).count() == 0


def test_drivers_equal_least_squares(spark):
    r = np.random.default_rng(1)
    rows, kept = [], []
    for i in range(200):
        discount, price, other, visits = int(r.integers(0, 4)) * 5.0, r.uniform(5, 9), r.uniform(5, 9), int(r.integers(0, 900))
        units = int(20 + discount - 5 * price / other + 0.1 * visits + r.normal() * 3 + 10)
        rows.append({"sku_id": "S1", "product_type": " Skin", "date": d("2024-01-01") + dt.timedelta(i), "price": price, "competitor_price": other,
                     "discount_percent": discount or None, "web_traffic": visits, "units_sold": units})
        kept.append([1, discount, price / other, visits, units])
    rows += [{**rows[i], "sku_id": "S2", "product_type": None} for i in range(20)]
    rows += [{**rows[i], "sku_id": "S3", "product_type": "flat", "discount_percent": 5.0} for i in range(60)]
    got = {(x.product_type, x.signal): (x.readings, x.effect, x.std_error) for x in demand_drivers(aug(spark, rows)).collect()}
    table = np.array(kept)
    x, y = table[:, :4], table[:, 4]
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    error = np.sqrt(((y - x @ fit) ** 2).sum() / 196 * np.diag(np.linalg.inv(x.T @ x)))
    for i, signal in enumerate(("discount_percent", "price_ratio", "web_traffic"), 1):
        assert got["skin", signal] == (200, pytest.approx(fit[i]), pytest.approx(error[i]))
        assert got[None, signal] == (20, None, None) and got["flat", signal] == (60, None, None)
    assert len(got) == 9
