"""End to end: write extracts of a clean hand-built feed, build, rebuild, load shipped lists."""

from __future__ import annotations

import datetime as dt
import uuid

from chainyard.plans.warehouse import Warehouse, write_all_extracts
from chainyard.sources.feeds import with_stored_order
from tests.builders import aug, d, pos, ts

LOAD_TIME = dt.datetime(2024, 6, 1, 12, 0, 0)


def _clean_feeds(spark):
    """A small made-up feed where every kept row passes every rule."""
    base = {"sku_id": "S1", "product_type": "skin", "warehouse_id": "W1", "location": "Port",
            "vendor_id": "V1", "supplier_name": "Acme", "defect_rate": 0.01, "lead_time_days": 5,
            "po_id": "PO1", "po_date": d("2024-01-01"), "promised_delivery_date": d("2024-01-06"),
            "inspection_results": "pass", "manufacturing_costs": 3.0, "stock_available": 10, "on_hand_qty": 12,
            "in_transit_qty": 1, "reorder_point": 4, "safety_stock": 2, "shipment_id": "SH1", "order_id": "PO1",
            "origin_lat": 1.0, "origin_lng": 2.0, "destination_lat": 3.0, "destination_lng": 4.0,
            "status": "in_transit", "event_timestamp": ts("2024-01-03 10:00:00"), "delay_hours": 0.0,
            "shipping_carrier": "C", "shipping_time_days": 2, "shipping_cost": 9.0, "date": d("2024-01-03"),
            "price": 5.0, "discount_percent": 10.0, "competitor_price": 6.0, "web_traffic": 100, "units_sold": 7}
    rows = [base,
            {**base, "status": "delivered", "event_timestamp": ts("2024-01-05 08:00:00"),
             "actual_delivery_date": d("2024-01-05"), "stock_available": 9, "date": d("2024-01-05")},
            {**base, "sku_id": "S2", "po_id": "PO2", "order_id": "PO2", "shipment_id": "SH2", "vendor_id": "V2",
             "supplier_name": "Bolt", "inspection_results": "fail"},
            {**base}]
    orders = pos(spark, [
        {"po_id": "PO1", "sku_id": "S1", "vendor_id": "V1", "po_date": d("2024-01-01"), "po_qty": 5.0,
         "promised_delivery_date": d("2024-01-06")},
        {"po_id": "PO2", "sku_id": "S2", "vendor_id": "V2", "po_date": d("2024-01-02"), "po_qty": 2.0,
         "promised_delivery_date": d("2024-01-09")},
    ])
    return aug(spark, rows), orders


def test_build_twice_gives_same_tables(spark, tmp_path):
    feed, orders = _clean_feeds(spark)
    folder = str(tmp_path / "extracts")
    written = {r["extract"]: r["rows_written"] for r in write_all_extracts(spark, feed, orders, folder).collect()}
    assert written["shipments"] == 4 and written["products"] == 2
    wh = Warehouse(spark, database=f"b_{uuid.uuid4().hex[:8]}", location=str(tmp_path / "db"))
    counts, reports = wh.build(folder, load_time=LOAD_TIME)
    first = {r["table_name"]: r["row_count"] for r in counts.collect()}
    assert first == {"demand": 3, "inventory": 2, "product": 2, "purchase_order": 2, "shipment": 2,
                     "vendor": 2, "warehouse": 1}
    snapshot = {t: sorted(map(tuple, wh.read(t).collect())) for t in first}
    write_all_extracts(spark, feed, orders, folder)
    counts, _ = wh.build(folder, load_time=LOAD_TIME)
    assert {t: sorted(map(tuple, wh.read(t).collect())) for t in first} == snapshot
    shipment = {r["shipment_id"]: r for r in wh.read("shipment").collect()}
    assert shipment["SH1"]["status"] == "in_transit" and shipment["SH1"]["event_timestamp"] == d("2024-01-03")
    assert [r.duplicates_dropped for r in reports if r.table == "shipment"] == [2]


def test_shipped_lists_load_in_stored_order(spark, tmp_path):
    lists = tmp_path / "lists"
    spark.createDataFrame([("S1", "a"), ("S2", "b"), ("S1", "c")], "sku_id string, product_type string") \
        .coalesce(1).write.parquet(str(lists / "product_list.parquet"))
    ordered = with_stored_order(spark.read.parquet(str(lists / "product_list.parquet")))
    assert [(r["sku_id"], r["_sub"]) for r in ordered.orderBy("_ord", "_sub").collect()] == [("S1", 0), ("S2", 1), ("S1", 2)]
    wh = Warehouse(spark, database=f"l_{uuid.uuid4().hex[:8]}", location=str(tmp_path / "db"))
    wh.recreate()
    wh.load("product", ordered, LOAD_TIME)
    assert sorted((r["sku_id"], r["product_type"]) for r in wh.read("product").collect()) == [("S1", "a"), ("S2", "b")]


def test_csv_extracts_build_the_same_tables(spark, tmp_path):
    feed, orders = _clean_feeds(spark)
    tables = {}
    for fmt in ("parquet", "csv"):
        folder = str(tmp_path / f"extracts-{fmt}")
        write_all_extracts(spark, feed, orders, folder, fmt=fmt)
        wh = Warehouse(spark, database=f"c_{uuid.uuid4().hex[:8]}", location=str(tmp_path / f"db-{fmt}"))
        wh.build(folder, load_time=LOAD_TIME, fmt=fmt)
        tables[fmt] = {t: sorted(map(tuple, wh.read(t).collect())) for t in wh.table_names()}
    assert tables["csv"] == tables["parquet"]


def test_csv_without_order_columns_keeps_file_order(spark, tmp_path):
    folder = tmp_path / "products"
    folder.mkdir()
    # A made-up extract as a spreadsheet tool would write it: no order columns.
    (folder / "products_data.csv").write_text("sku_id,product_type\nS2,b\nS1,a\nS2,z\nS1,NA\n", encoding="utf-8")
    wh = Warehouse(spark, database=f"o_{uuid.uuid4().hex[:8]}", location=str(tmp_path / "db"))
    wh.create_tables()
    from chainyard.sources.extract_store import read_extract
    from chainyard.schema import PRODUCT

    report = wh.load("product", read_extract(spark, str(folder), "csv", PRODUCT.columns), LOAD_TIME)
    assert sorted((r["sku_id"], r["product_type"]) for r in wh.read("product").collect()) == [("S1", "a"), ("S2", "b")]
    assert report.duplicates_dropped == 2
