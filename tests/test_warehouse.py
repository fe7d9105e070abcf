"""Warehouse loads: keep-first, orphans, defaults, strict rules, cascades, builds."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from chainyard.plans.warehouse import LoadRejected, Warehouse, reload_from_stored
from tests.builders import d, ts

LOAD_TIME = dt.datetime(2024, 6, 1, 12, 0, 0)


def extract(spark, schema: str, rows: list[tuple]):
    """Rows in extract order: _ord is the position, _sub is 0."""
    return spark.createDataFrame([r + (i, 0) for i, r in enumerate(rows)], schema + ", _ord bigint, _sub bigint")


@pytest.fixture()
def wh(spark, tmp_path):
    w = Warehouse(spark, database=f"t_{uuid.uuid4().hex[:8]}", location=str(tmp_path / "db"))
    w.create_tables()
    return w


def products(spark, *skus):
    return extract(spark, "sku_id string, product_type string", [(s, "t") for s in skus])


def vendors(spark, *ids):
    return extract(spark, "vendor_id string, supplier_name string, defect_rate double, lead_time_days bigint, "
                   "quality_score double", [(v, "n", 0.1, 3, 4.5) for v in ids])


def orders(spark, *rows):
    return extract(spark, "po_id string, sku_id string, vendor_id string, po_date date, po_qty double, "
                   "promised_delivery_date date, inspection_results string, manufacturing_costs double, "
                   "actual_receipt_qty double",
                   [(p, s, v, d("2024-01-01"), 1.0, d("2024-01-05"), "pass", 1.0, 1.0) for p, s, v in rows])


SHIP = ("shipment_id string, order_id string, origin_lat double, origin_lng double, destination_lat double, "
        "destination_lng double, status string, event_timestamp timestamp_ntz, estimated_delivery_date date, "
        "actual_delivery_date date, delay_hours double, shipping_carrier string, shipping_time_days bigint, "
        "shipping_cost double")


def shipment(sid, order, event="2024-01-05 18:00:00", delivered=None, delay=1.0):
    return (sid, order, 1.0, 1.0, 2.0, 2.0, "delivered", ts(event), None,
            d(delivered) if delivered else None, delay, "C", 1, 1.0)


def load_parents(spark, wh):
    wh.load("product", products(spark, "S1"), LOAD_TIME)
    wh.load("vendor", vendors(spark, "V1"), LOAD_TIME)
    wh.load("purchase_order", orders(spark, ("PO1", "S1", "V1")), LOAD_TIME)


def test_first_row_kept_and_audit_times_set(spark, wh):
    report = wh.load("product", extract(spark, "sku_id string, product_type string",
                                        [("S1", "a"), ("S1", "b"), (None, "c"), (None, "d")]), LOAD_TIME)
    rows = {r["sku_id"]: r for r in wh.read("product").collect()}
    assert {k: r["product_type"] for k, r in rows.items()} == {"S1": "a", None: "c"}
    assert report.duplicates_dropped == 2 and report.rows_written == 2
    assert all(r["created_at"] == r["updated_at"] for r in rows.values())


def test_loading_twice_gives_same_rows(spark, wh):
    ext = products(spark, "S1", "S2")
    wh.load("product", ext, LOAD_TIME)
    first = sorted(tuple(r) for r in wh.read("product").collect())
    wh.load("product", ext, LOAD_TIME)
    assert sorted(tuple(r) for r in wh.read("product").collect()) == first


def test_orphan_first_row_loses_the_shipment(spark, wh):
    load_parents(spark, wh)
    report = wh.load("shipment", extract(spark, SHIP, [shipment("SH1", "PO404"), shipment("SH1", "PO1")]), LOAD_TIME)
    assert wh.read("shipment").count() == 0
    assert (report.duplicates_dropped, report.orphans_dropped) == (1, 1)


def test_same_day_delivery_passes_and_null_delay_stays_null(spark, wh):
    load_parents(spark, wh)
    wh.load("shipment", extract(spark, SHIP, [shipment("SH1", "PO1", delivered="2024-01-05", delay=None)]), LOAD_TIME)
    row = wh.read("shipment").first()
    assert row["event_timestamp"] == d("2024-01-05") and row["delay_hours"] is None


def test_absent_counts_default_to_zero_explicit_null_rejected(spark, wh):
    wh.load("product", products(spark, "S1"), LOAD_TIME)
    wh.load("warehouse", extract(spark, "warehouse_id string, location string", [("W1", "x")]), LOAD_TIME)
    inv = "warehouse_id string, sku_id string, stock_available bigint, on_hand_qty bigint, in_transit_qty bigint, " \
          "reorder_point bigint"
    wh.load("inventory", extract(spark, inv, [("W1", "S1", 1, 2, 3, 4)]), LOAD_TIME)
    assert wh.read("inventory").first()["safety_stock"] == 0
    with_null = extract(spark, inv + ", safety_stock bigint", [("W1", "S1", 1, 2, 3, 4, None)])
    with pytest.raises(LoadRejected) as err:
        wh.load("inventory", with_null, LOAD_TIME)
    assert err.value.breaches == {"not_null:safety_stock": 1}
    assert wh.read("inventory").first()["safety_stock"] == 0


def test_unknown_parent_key_rejects_and_keeps_old_rows(spark, wh):
    wh.load("product", products(spark, "S1"), LOAD_TIME)
    dem = "date date, sku_id string, price double, discount_percent double, competitor_price double, " \
          "web_traffic bigint, units_sold bigint"
    wh.load("demand", extract(spark, dem, [(d("2024-01-01"), "S1", 1.0, 0.0, 1.0, 1, 1)]), LOAD_TIME)
    with pytest.raises(LoadRejected) as err:
        wh.load("demand", extract(spark, dem, [(d("2024-01-02"), "S404", 1.0, 150.0, 1.0, 1, 1)]), LOAD_TIME)
    assert err.value.breaches == {"foreign_key:sku_id": 1, "check:discount_percent": 1}
    assert wh.read("demand").count() == 1


def test_check_bounds(spark, wh):
    ok = extract(spark, "vendor_id string, supplier_name string, defect_rate double, lead_time_days bigint, "
                 "quality_score double", [("A", "n", 0.0, 0, 0.0), ("B", "n", 1.0, None, 5.0), ("C", "n", None, 1, None)])
    wh.load("vendor", ok, LOAD_TIME)
    bad = extract(spark, "vendor_id string, supplier_name string, defect_rate double", [("D", "n", 1.01)])
    with pytest.raises(LoadRejected) as err:
        wh.load("vendor", bad, LOAD_TIME)
    assert err.value.breaches == {"check:defect_rate": 1}
    wh.load("product", products(spark, "S1"), LOAD_TIME)
    po = orders(spark, ("PO1", "S1", "A")).withColumn("po_qty", F.lit(0.0))
    with pytest.raises(LoadRejected) as err:
        wh.load("purchase_order", po.replace("pass", "Pass", subset=["inspection_results"]), LOAD_TIME, strict=True)
    assert err.value.breaches == {"check:po_qty": 1, "check:inspection_results": 1}


def test_extra_column_is_rejected(spark, wh):
    odd = extract(spark, "vendor_id string, supplier_name string, po_id string", [("V1", "n", "PO1")])
    with pytest.raises(LoadRejected):
        wh.load("vendor", odd, LOAD_TIME)


def test_vendor_reload_empties_orders_and_shipments_only(spark, wh):
    load_parents(spark, wh)
    wh.load("warehouse", extract(spark, "warehouse_id string, location string", [("W1", "x")]), LOAD_TIME)
    wh.load("shipment", extract(spark, SHIP, [shipment("SH1", "PO1")]), LOAD_TIME)
    report = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in reload_from_stored(wh, "vendor").collect()}
    assert report["vendor"] == (1, 1)
    assert report["purchase_order"] == (1, 0) and report["shipment"] == (1, 0)
    assert report["product"] == (1, 1) and report["warehouse"] == (1, 1)


def test_cascade_delete_is_transitive(spark, wh):
    wh.load("product", products(spark, "S1", "S2"), LOAD_TIME)
    wh.load("vendor", vendors(spark, "V1", "V2"), LOAD_TIME)
    wh.load("purchase_order", orders(spark, ("PO1", "S1", "V1"), ("PO2", "S2", "V2"), ("PO3", "S1", "V2")), LOAD_TIME)
    wh.load("shipment", extract(spark, SHIP, [shipment("SH1", "PO1"), shipment("SH2", "PO2"), shipment("SH3", "PO3")]),
            LOAD_TIME)
    keys = spark.createDataFrame([("V2",)], "vendor_id string")
    removed = {r["table_name"]: r["rows_removed"] for r in wh.cascade_delete("vendor", keys).collect()}
    assert removed == {"product": 0, "warehouse": 0, "vendor": 1, "purchase_order": 2, "inventory": 0,
                       "shipment": 2, "demand": 0}
    assert [r["shipment_id"] for r in wh.read("shipment").collect()] == ["SH1"]


def test_build_with_only_two_extracts(spark, wh, tmp_path):
    folder = str(tmp_path / "extracts")
    products(spark, "S1", "S2").write.parquet(f"{folder}/products")
    extract(spark, "warehouse_id string, location string", [("W1", "x")]).write.parquet(f"{folder}/warehouses")
    counts, reports = wh.build(folder, load_time=LOAD_TIME)
    got = {r["table_name"]: r["row_count"] for r in counts.collect()}
    assert got == {"product": 2, "warehouse": 1, "vendor": 0, "purchase_order": 0, "inventory": 0,
                   "shipment": 0, "demand": 0}
    assert [r.table for r in reports if r.skipped] == ["vendor", "purchase_order", "inventory", "shipment", "demand"]


def test_recreate_drops_every_table(spark, wh, tmp_path):
    spark.sql(f"CREATE TABLE {wh.qualified('scratch_notes')} (x int) USING parquet")
    folder = str(tmp_path / "none")
    counts, _ = wh.build(folder, recreate=True, load_time=LOAD_TIME)
    assert sorted(r["table_name"] for r in counts.collect()) == sorted(
        ["product", "warehouse", "vendor", "purchase_order", "inventory", "shipment", "demand"])


def test_preview_in_key_order_nulls_last(spark, wh):
    wh.load("product", extract(spark, "sku_id string, product_type string",
                               [(None, "z"), ("S2", "a"), ("S10", "b")]), LOAD_TIME)
    rows = [(r["row_no"], r["row_key"]) for r in wh.preview().filter("table_name = 'product'").orderBy("row_no").collect()]
    assert rows == [(1, "S10"), (2, "S2"), (3, "")]


def test_keys_that_collide_after_date_cut_are_rejected(spark, wh):
    wh.load("product", products(spark, "S1"), LOAD_TIME)
    # Two readings of one SKU at different times of the same day: both are first of their
    # (timestamp, sku) key, and become one key once the date is cut.
    dem = "date timestamp_ntz, sku_id string, price double, discount_percent double, competitor_price double, " \
          "web_traffic bigint, units_sold bigint"
    rows = [(ts("2024-01-01 08:00:00"), "S1", 1.0, 0.0, 1.0, 1, 1), (ts("2024-01-01 09:00:00"), "S1", 1.0, 0.0, 1.0, 1, 2)]
    with pytest.raises(LoadRejected) as err:
        wh.load("demand", extract(spark, dem, rows), LOAD_TIME)
    assert err.value.breaches == {"primary_key": 2}
