"""Feed cleaning, sales totals, stock replays, forecasts and keyless loads on small made-up feeds."""

from __future__ import annotations

import json

import numpy as np

from chainyard import jobs
from chainyard.plans.cleaning import clean_feed, drop_repeats
from chainyard.plans.sales import monthly_forecasts, replay_days, replay_stock
from chainyard.plans.validation import dropped_duplicates
from chainyard.plans.extracts import build_extracts
from chainyard.plans.warehouse import Warehouse
from chainyard.session import work_dir
from chainyard.sources.csv import MISSING_VALUES, read_csv, write_csv
from tests.builders import aug, d, pos, ts

SALES = "sale_id bigint, warehouse_id string, sku_id string, date date, units_sold bigint"


def test_clean_feed_by_hand(spark):
    feed = aug(spark, [
        {"sku_id": " sku1\n", "status": "In Transit", "location": "Oslo", "defect_rate": 4.0},
        {"sku_id": "SKU1", "status": "in_transit ", "location": "OSLO", "defect_rate": None},
        {"sku_id": "", "location": "OSLO ", "stock_available": -1, "defect_rate": float("nan")},
        # Delivered on the day of the event is possible, the day before is not.
        {"event_timestamp": ts("2024-05-02T18:00:00"), "actual_delivery_date": d("2024-05-02")},
        {"event_timestamp": ts("2024-05-02T18:00:00"), "actual_delivery_date": d("2024-05-01")},
    ])
    cleaned = clean_feed(feed)
    rows = {r.feed_row: r for r in cleaned.collect()}
    assert set(rows) == {100, 300, 400, 500}
    assert (rows[100].sku_id, rows[100].status, rows[100].location, rows[100].defect_rate) == ("SKU1", "in_transit", "OSLO", None)
    assert (rows[300].sku_id, rows[300].stock_available, rows[300].defect_rate) == (None, None, None)
    assert rows[400].actual_delivery_date == d("2024-05-02") and rows[500].actual_delivery_date is None
    assert rows[400].event_timestamp == ts("2024-05-02T18:00:00")
    assert sorted(map(str, clean_feed(cleaned).collect())) == sorted(map(str, rows.values()))


def test_only_rows_with_repeats_are_shuffled(spark):
    nan = float("nan")
    rows = [(1, "a", 0.0), (2, "a", -0.0), (3, None, nan), (4, None, nan), (5, None, None), (6, "b", 1.0), (0, "b", 1.0), (7, "c", -0.0)]
    kept = drop_repeats(spark.createDataFrame(rows, "feed_row bigint, location string, defect_rate double"), "feed_row")
    found = {r.feed_row: str(r.defect_rate) for r in kept.collect()}
    assert found == {0: "1.0", 1: "0.0", 3: "nan", 5: "None", 7: "0.0"}
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_replay_by_hand():
    # Day 0: 8 of 10 left, at the reorder point, so 3 + 8 - 8 are ordered and arrive on day 2.
    out = replay_days(np.array([[2, 9, 1, 0]]), np.array([10]), np.array([8]), np.array([3]), 2)
    assert {k: int(v[0]) for k, v in out.items()} == {
        "demanded": 12, "served": 11, "short_days": 1, "orders": 2, "final_stock": 10}


def test_replay_counts_only_whole_lines_and_latest_reading(spark):
    feed = aug(spark, [
        {"warehouse_id": "W", "sku_id": "S", "event_timestamp": ts("2024-01-01T00:00:00"), "stock_available": 1,
         "reorder_point": 0, "safety_stock": 0},
        {"warehouse_id": "W", "sku_id": "S", "event_timestamp": ts("2024-01-02T00:00:00"), "stock_available": 5,
         "reorder_point": 0, "safety_stock": 0},
        {"warehouse_id": "W", "sku_id": "T", "event_timestamp": ts("2024-01-02T00:00:00"), "stock_available": 5,
         "reorder_point": 0, "safety_stock": None}])
    sales = spark.createDataFrame([(1, "W", "S", d("2024-01-01"), 2), (2, "W", "S", d("2024-01-01"), 1),
                                   (3, "W", "S", None, 9), (4, "W", "S", d("2024-01-03"), -4),
                                   (5, "W", "T", d("2024-01-02"), 1)], SALES)
    rows = replay_stock(feed, sales).collect()
    assert sorted(tuple(r) for r in rows) == [("W", "S", lead, 3, 3, 0, 0, 2) for lead in (7, 14, 28)]
    assert replay_stock(feed, sales.limit(0)).count() == 0


def test_forecasts_use_earlier_months_only(spark):
    lines = [(12 * y + m, "W", "S", d(f"{2022 + y}-{m:02d}-05"), 10) for y in range(2) for m in range(1, 13)]
    changed = lines[:-1] + [(99, "W", "S", d("2023-12-05"), 5000)]
    first, second = ([tuple(r) for r in monthly_forecasts(spark.createDataFrame(x, SALES)).orderBy("month").collect()]
                     for x in (lines, changed))
    assert first == second and len(first) == 12 and first[0][:3] == ("S", d("2023-01-01"), 10.0)
    assert monthly_forecasts(spark.createDataFrame([], SALES)).count() == 0


def test_forecasts_beat_repeating_last_month(spark, sf001):
    from pyspark.sql import functions as F

    sales = spark.read.parquet(f"{sf001}/warehouse_demand.parquet")
    actual = (sales.filter("date IS NOT NULL AND sku_id IS NOT NULL AND units_sold >= 0")
              .groupBy("sku_id", F.trunc("date", "month").alias("month")).agg(F.sum("units_sold").alias("units")))
    before = actual.select("sku_id", F.add_months("month", 1).alias("month"), F.col("units").alias("previous"))
    joined = (jobs.forecast_learning_loop(spark, sf001).join(actual, ["sku_id", "month"], "left")
              .join(before, ["sku_id", "month"], "left").fillna(0, ["units", "previous"]))
    error, naive, covered = joined.agg(
        F.avg(F.abs(F.col("units") - F.col("forecast_units"))), F.avg(F.abs(F.col("units") - F.col("previous"))),
        F.avg((F.col("units") <= F.col("upper_units")).cast("double"))).first()
    assert error <= 0.9 * naive and 0.85 <= covered <= 0.97


def test_order_book_keeps_repeats_and_replaces_rows(spark):
    wh = Warehouse(spark, "order_book_test", work_dir(spark, "order-book"))
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, "A", "x"), (4, None, "x"), (5, "a", "y")],
                                 "_ord bigint, sku string, vendor string")
    allowed = spark.createDataFrame([("a",), (None,)], "k string")
    vendors = spark.createDataFrame([("x",)], "k string")
    for _ in range(2):
        report = wh.load_unkeyed("orders", rows, [("sku", allowed), ("absent", allowed), ("vendor", vendors)])
        assert (report.repeated_rows, report.dropped) == (1, {"sku": 2, "vendor": 1})
        assert [r["_ord"] for r in report.first_repeats] == [2]
        assert [tuple(r) for r in wh.read("orders").collect()] == [("a", "x")] * 2


def test_dropped_duplicates_by_hand(spark):
    feed = aug(spark, [{"sku_id": "S", "product_type": t} for t in (None, "b", "c", "b", "d", "e", "f", "g")])
    rows = dropped_duplicates(build_extracts(feed, pos(spark, []))).filter("table_name = 'product'").collect()
    assert [(r.sample_no, r.row_key, json.loads(r.row_json)["product_type"]) for r in rows] == [
        (i + 1, "S", t) for i, t in enumerate("bcdef")]


def test_csv_build_accounts_for_every_row(spark, odd_dir):
    rows = jobs.csv_warehouse_build(spark, odd_dir).collect()
    assert len(rows) == 7
    for r in rows:
        assert r.rows_read == r.duplicates + r.orphans + r.rejected + r.row_count


def test_csv_line_breaks_and_missing_values(spark, scratch):
    texts = [" a\r\nb ", "c\rd", 'say "x", y', "n/a", "", None, "N/a"]
    df = spark.createDataFrame([(i, t, float("nan")) for i, t in enumerate(texts)], "i bigint, t string, x double")
    write_csv(df.coalesce(1), f"{scratch}/t")
    rows = read_csv(spark, f"{scratch}/t", df.schema, MISSING_VALUES).orderBy("i").collect()
    assert [r.t for r in rows] == texts[:3] + [None, None, None, "N/a"]
    assert all(r.x is None for r in rows)
