"""Extract semantics on hand-built rows: order, NULL keys, backfill, fan-out, sorting."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainyard.operators.dedup import keep_first
from chainyard.plans import extracts as ex
from chainyard.sources.extract_store import without_order
from tests.builders import aug, d, pos


def test_first_last_and_fanout(spark):
    feed = aug(spark, [
        {"po_id": "PO1", "inspection_results": "fail", "manufacturing_costs": 10.0},
        {"po_id": "PO1", "inspection_results": "fail", "manufacturing_costs": 10.0},
        {"po_id": "PO1", "inspection_results": "pass", "manufacturing_costs": 12.0},
    ])
    orders = pos(spark, [{"po_id": "PO1", "sku_id": "S", "vendor_id": "V", "po_qty": 3.0}])
    extract = ex.extract_purchase_orders(feed, orders)
    assert extract.count() == 2
    first = keep_first(extract, ["po_id"]).collect()
    assert [r["inspection_results"] for r in first] == ["fail"]
    vendor_po = ex.vendor_po_extract(feed, orders).collect()
    assert [r["inspection_results"] for r in vendor_po] == ["pass"]
    assert all(r["actual_receipt_qty"] == 3.0 for r in extract.collect())


def test_last_row_is_taken_whole_and_lead_time_backfilled(spark):
    feed = aug(spark, [{"po_id": "PO1", "lead_time_days": 9}, {"po_id": "PO1", "lead_time_days": None}])
    orders = pos(spark, [{"po_id": "PO1", "po_date": d("2024-01-01"), "promised_delivery_date": d("2024-01-05")}])
    row = ex.vendor_po_extract(feed, orders).first()
    assert row["lead_time_days"] == 4


def test_null_po_ids_match_and_unmatched_po_gets_date_lead(spark):
    feed = aug(spark, [{"po_id": None, "supplier_name": "n"}])
    orders = pos(spark, [
        {"po_id": None},
        {"po_id": "PO9", "po_date": d("2024-01-01"), "promised_delivery_date": d("2024-01-11")},
    ])
    rows = {r["po_id"]: r for r in ex.vendor_po_extract(feed, orders).collect()}
    assert rows[None]["supplier_name"] == "n"
    assert rows["PO9"]["supplier_name"] is None and rows["PO9"]["lead_time_days"] == 10


def test_absent_optional_column_still_gives_sixteen_columns(spark):
    feed = aug(spark, [{"po_id": "PO1", "production_volumes": 5}]).drop("production_volumes")
    orders = pos(spark, [{"po_id": "PO1"}])
    out = without_order(ex.vendor_po_extract(feed, orders))
    assert [c for c, _ in ex.VENDOR_PO_COLUMNS] == out.columns
    assert out.first()["production_volumes"] is None
    assert dict(out.dtypes)["production_volumes"] == "bigint"


def test_shipment_nulls(spark):
    feed = aug(spark, [
        {"shipment_id": "S1", "order_id": None, "status": "pending"},
        {"shipment_id": "S2", "order_id": "PO1", "status": None},
    ])
    shipments = ex.extract_shipments(feed).collect()
    assert [(r["shipment_id"], r["status"]) for r in shipments] == [("S2", "pending")]
    logistics = ex.logistics_extract(feed).orderBy("_ord").collect()
    assert [(r["order_id"], r["status"]) for r in logistics] == [(None, "pending"), ("PO1", None)]


def test_warehouse_null_kept_in_extract_dropped_in_dimension(spark):
    feed = aug(spark, [{"warehouse_id": "WH1", "location": None}, {"warehouse_id": "WH2", "location": "x"}])
    assert without_order(ex.extract_warehouses(feed)).count() == 2
    assert [tuple(r) for r in ex.warehouse_dimension(feed).collect()] == [("WH2", "x")]


def test_product_dimension_sorts_by_code_point_nulls_last(spark):
    feed = aug(spark, [{"sku_id": "SKU2", "product_type": "a"}, {"sku_id": None, "product_type": "a"},
                       {"sku_id": "SKU10", "product_type": "b"}, {"sku_id": "SKU10", "product_type": None},
                       {"sku_id": "SKU10", "product_type": " B"}])
    got = [tuple(r) for r in ex.product_dimension(feed).collect()]
    assert got == [("SKU10", " B"), ("SKU10", "b"), ("SKU10", None), ("SKU2", "a"), (None, "a")]


def test_distinct_extracts_keep_case_and_first_feed_row(spark):
    feed = aug(spark, [{"sku_id": "S", "product_type": "x", "feed_row": 7},
                       {"sku_id": "S", "product_type": " X", "feed_row": 3},
                       {"sku_id": "S", "product_type": "x", "feed_row": 1}])
    rows = {r["product_type"]: r["_ord"] for r in ex.extract_products(feed).collect()}
    assert rows == {"x": 1, " X": 3}


def test_vendor_quality_score_is_a_parameter(spark):
    feed = aug(spark, [{"vendor_id": "V1", "supplier_name": "n"}])
    assert ex.extract_vendors(feed, quality_score=3.0).first()["quality_score"] == 3.0
    assert ex.extract_vendors(feed).first()["quality_score"] == 4.5


def test_keep_first_does_not_depend_on_partitioning(spark):
    feed = aug(spark, [{"sku_id": f"S{i % 3}", "product_type": f"t{i}", "feed_row": 1000 - i} for i in range(60)])
    expected = sorted(tuple(r) for r in keep_first(ex.extract_products(feed), ["sku_id"]).drop("_sub").collect())
    for parts in (1, 3, 7):
        shuffled = ex.extract_products(feed.repartition(parts, F.rand(parts)))
        got = sorted(tuple(r) for r in keep_first(shuffled, ["sku_id"]).drop("_sub").collect())
        assert got == expected


def test_duplicate_rows_by_key_and_whole_row(spark):
    from chainyard.operators.dedup import duplicate_rows, first_duplicates

    rows = spark.createDataFrame([("a", 1, 1, 0), ("a", 2, 2, 0), ("b", 1, 3, 0), ("a", 1, 4, 0), (None, 5, 5, 0),
                                  (None, 6, 6, 0)], "k string, v int, _ord bigint, _sub bigint")
    by_key = sorted(r["_ord"] for r in duplicate_rows(rows, ["k"]).collect())
    assert by_key == [2, 4, 6]
    whole = sorted(r["_ord"] for r in duplicate_rows(rows).collect())
    assert whole == [4]
    assert [r["_ord"] for r in first_duplicates(rows, ["k"], rows=2).collect()] == [2, 4]
