"""Loads that fail leave everything as it was, and jobs read only the feeds they need. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainyard import jobs
from chainyard.plans.warehouse import LoadRejected, Warehouse
from chainyard.session import work_dir
from tests.builders import aug, d, ts


def test_failed_write_keeps_the_old_rows(spark):
    wh = Warehouse(spark, "safe_loads_test", work_dir(spark, "safe"))
    wh.create_tables()
    rows = spark.createDataFrame([("S1", "a"), ("S2", "b")], "sku_id string, product_type string").withColumns(
        {"created_at": F.current_timestamp(), "updated_at": F.current_timestamp()})
    wh.overwrite("product", rows)
    broken = rows.withColumn("product_type", F.when(F.col("sku_id") == "S2", F.raise_error("lost")).otherwise("new"))
    with pytest.raises(Exception, match="lost"):
        wh.overwrite("product", broken)
    assert sorted(r.product_type for r in wh.read("product").collect()) == ["a", "b"]
    wh.recreate()
    assert wh.read("product").count() == 0


def test_jobs_without_the_po_feed(spark, scratch):
    aug(spark, [{"sku_id": "S", "product_type": "t", "warehouse_id": "W", "stock_available": 3, "in_transit_qty": 0,
                 "event_timestamp": ts("2024-01-01T00:00:00"), "date": d("2024-01-01"), "units_sold": 2,
                 "po_id": "P", "po_date": d("2024-01-01"), "promised_delivery_date": d("2024-01-05")}],
        ).write.parquet(f"{scratch}/aug_feed.parquet")
    assert [r.sku_id for r in jobs.load_product(spark, scratch).collect()] == ["S"]
    assert [r.lead_time_days for r in jobs.replenishment_policy(spark, scratch).collect()] == [4.0]


def test_shipment_load_names_its_own_rules(spark, sf001):
    with pytest.raises(LoadRejected) as caught:
        jobs.load_shipment(spark, sf001)
    assert caught.value.table == "shipment"
