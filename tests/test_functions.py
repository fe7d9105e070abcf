"""Scalar functions: calendar, day counts, promotion flag, distance."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainyard.functions import days_between, haversine_km, iso_week, iso_year, promotion_flag
from tests.builders import d, ts


def test_iso_week_and_year(spark):
    df = spark.createDataFrame([(d("2021-01-03"),), (d("2024-12-30"),), (None,)], "x date")
    got = [tuple(r) for r in df.select(iso_week("x"), iso_year("x")).collect()]
    assert got == [(53, 2020), (1, 2025), (None, None)]


def test_promotion_flag(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (None,)], "x double")
    assert [r[0] for r in df.select(promotion_flag("x")).collect()] == [0, 1, 0]


def test_days_between_rounds_down(spark):
    df = spark.createDataFrame([
        (ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00")),
        (ts("2024-01-01 23:00:00"), ts("2024-01-02 01:00:00")),
        (ts("2024-01-02 01:00:00"), ts("2024-01-01 23:00:00")),
    ], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(days_between("a", "b")).collect()] == [0, 0, -1]
    dates = spark.createDataFrame([(d("2024-01-01"), d("2024-01-11"))], "a date, b date")
    assert dates.select(days_between("a", "b")).first()[0] == 10


def test_haversine_symmetric_and_zero(spark):
    df = spark.createDataFrame([(10.0, 20.0, -30.0, 40.0), (5.0, 5.0, 5.0, 5.0)], "a double, b double, c double, e double")
    row = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("e")).alias("x"),
                    haversine_km(F.col("c"), F.col("e"), F.col("a"), F.col("b")).alias("y")).collect()
    assert abs(row[0]["x"] - row[0]["y"]) < 1e-9 and row[1]["x"] == 0.0
    # One degree of latitude on a 6371 km sphere.
    one = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0)], "a double, b double, c double, e double")
    got = one.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("e"))).first()[0]
    assert abs(got - 111.19492664455873) < 1e-6


def test_feed_column_check_reports_missing_and_wrong_types(spark):
    from chainyard.sources.feeds import column_check

    # A made-up PO feed: po_qty stored as text, promised_delivery_date absent, one extra column.
    pos = spark.createDataFrame([(1, "PO1", "S", "V", d("2024-01-01"), "5", "x")],
                                "feed_row bigint, po_id string, sku_id string, vendor_id string, po_date date, "
                                "po_qty string, note string")
    rows = {(r["feed"], r["column_name"]): (r["actual_type"], r["status"])
            for r in column_check(spark, {"po_feed": pos}).collect()}
    assert rows[("po_feed", "po_qty")] == ("string", "wrong_type")
    assert rows[("po_feed", "promised_delivery_date")] == (None, "missing")
    assert rows[("po_feed", "po_id")] == ("string", "ok")
    assert ("po_feed", "note") not in rows
    assert all(status == "missing" for (feed, _), (_, status) in rows.items() if feed == "aug_feed")
