"""Every rule has a passing and a failing case: one changed value breaks exactly that rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainyard.operators.quality import FAILED, flag_rules
from chainyard.schema import TABLE_BY_NAME, TABLES

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 5)

# One row per table that passes every rule (boundary values where a range has one).
GOOD = {
    "product": {"sku_id": "S1", "product_type": "t"},
    "warehouse": {"warehouse_id": "W1", "location": "x"},
    "vendor": {"vendor_id": "V1", "supplier_name": "n", "defect_rate": 1.0, "lead_time_days": 0, "quality_score": 5.0},
    "purchase_order": {"po_id": "PO1", "sku_id": "S1", "vendor_id": "V1", "po_date": D1, "po_qty": 0.5,
                       "promised_delivery_date": D1, "actual_receipt_qty": 0.0, "inspection_results": "pending",
                       "manufacturing_costs": 0.0},
    "inventory": {"warehouse_id": "W1", "sku_id": "S1", "stock_available": 0, "on_hand_qty": 0, "in_transit_qty": 0,
                  "reorder_point": 0, "safety_stock": 0},
    "shipment": {"shipment_id": "SH1", "order_id": "PO1", "origin_lat": -90.0, "origin_lng": -180.0,
                 "destination_lat": 90.0, "destination_lng": 180.0, "status": "cancelled", "event_timestamp": D2,
                 "estimated_delivery_date": D2, "actual_delivery_date": D2, "delay_hours": 0.0,
                 "shipping_carrier": "C", "shipping_time_days": 0, "shipping_cost": 0.0},
    "demand": {"date": D1, "sku_id": "S1", "price": 0.0, "discount_percent": 100.0, "competitor_price": 0.0,
               "web_traffic": 0, "units_sold": 0},
}

# A value breaking each value rule, by table and the rule's first column.
BREAK = {
    ("vendor", "defect_rate"): 1.01, ("vendor", "lead_time_days"): -1, ("vendor", "quality_score"): 5.5,
    ("purchase_order", "po_qty"): 0.0, ("purchase_order", "actual_receipt_qty"): -0.5,
    ("purchase_order", "inspection_results"): "Pass", ("purchase_order", "manufacturing_costs"): -1.0,
    ("purchase_order", "promised_delivery_date"): dt.date(2023, 12, 31),
    ("inventory", "stock_available"): -1, ("inventory", "on_hand_qty"): -1, ("inventory", "in_transit_qty"): -1,
    ("inventory", "reorder_point"): -1, ("inventory", "safety_stock"): -1,
    ("shipment", "origin_lat"): -90.5, ("shipment", "origin_lng"): 180.5, ("shipment", "destination_lat"): 91.0,
    ("shipment", "destination_lng"): -181.0, ("shipment", "status"): "in transit",
    ("shipment", "actual_delivery_date"): dt.date(2024, 1, 4), ("shipment", "delay_hours"): -0.1,
    ("shipment", "shipping_time_days"): -1, ("shipment", "shipping_cost"): -0.01,
    ("demand", "price"): -0.01, ("demand", "discount_percent"): 100.5, ("demand", "competitor_price"): -1.0,
    ("demand", "web_traffic"): -1, ("demand", "units_sold"): -1,
}

PARENTS = {"product": ("S1",), "warehouse": ("W1",), "vendor": ("V1",), "purchase_order": ("PO1",)}

CASES = ([(t.name, c.rule, c.column, BREAK[(t.name, c.column)]) for t in TABLES for c in t.checks]
         + [(t.name, f"not_null:{c}", c, None) for t in TABLES for c in t.not_null]
         + [(t.name, fk.rule, fk.column, "UNKNOWN") for t in TABLES for fk in t.foreign_keys])


def _flags(spark, table: str, row: dict) -> list[str]:
    spec = TABLE_BY_NAME[table]
    df = spark.createDataFrame([tuple(row[c] for c, _ in spec.columns)], ", ".join(f"{c} {t}" for c, t in spec.columns))
    parents = {name: spark.createDataFrame([(k,) for k in keys], f"{TABLE_BY_NAME[name].key[0]} string")
               for name, keys in PARENTS.items()}
    return sorted(flag_rules(df.withColumn("_ord", F.lit(0)), spec, parents).select(F.explode(FAILED)).
                  toPandas().iloc[:, 0].tolist())


def test_rule_counts():
    assert sum(len(t.checks) for t in TABLES) == 27
    assert sum(len(t.not_null) for t in TABLES) == 21
    assert sum(len(t.foreign_keys) for t in TABLES) == 6


@pytest.mark.parametrize("table", sorted(GOOD))
def test_good_rows_pass(spark, table):
    assert _flags(spark, table, GOOD[table]) == []


@pytest.mark.parametrize("table,rule,column,value", CASES, ids=[f"{c[0]}-{c[1]}" for c in CASES])
def test_one_broken_value_breaks_one_rule(spark, table, rule, column, value):
    row = {**GOOD[table], column: value}
    assert _flags(spark, table, row) == [rule]
