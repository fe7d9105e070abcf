"""Feeds stored as one file or as a folder of part files, and reports on carriers and vendors with few facts."""

from __future__ import annotations

import datetime as dt
import os

from chainyard import jobs
from chainyard.plans.analytics import carrier_performance
from chainyard.plans.planning import vendor_risk_alerts
from chainyard.sources.feeds import AUG_FEED_SCHEMA, PO_FEED_SCHEMA


def test_streams_read_a_feed_of_part_files(spark, data_root, scratch):
    whole = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{whole}/aug_feed.parquet").repartition(3).write.parquet(f"{scratch}/aug_feed.parquet")
    for job in (jobs.stream_latest_status, jobs.stream_reorder_alerts):
        expected = sorted(map(str, job(spark, whole).collect()))
        assert expected and sorted(map(str, job(spark, scratch).collect())) == expected


def test_carrier_without_deliveries_has_no_rate(spark):
    feed = spark.createDataFrame([{"feed_row": 1, "shipment_id": "SH1", "shipping_carrier": "Slow", "status": "pending"}], AUG_FEED_SCHEMA)
    row = carrier_performance(feed).first()
    assert (row["shipments"], row["delivered"], row["on_time_rate"]) == (1, 0, None)


def test_small_and_free_vendors_are_judged(spark):
    day = dt.date(2024, 1, 1)
    costs = [("V1", 0, 0.0), ("V1", 300, 5.0), ("V2", 0, 10.0), ("V2", 300, 20.0)]
    feed = spark.createDataFrame([{"feed_row": i, "vendor_id": v, "po_date": day + dt.timedelta(d), "manufacturing_costs": c}
                                  for i, (v, d, c) in enumerate(costs)], AUG_FEED_SCHEMA)
    alerts = vendor_risk_alerts(feed, spark.createDataFrame([], PO_FEED_SCHEMA)).collect()
    assert [(r["vendor_id"], r["alert"], r["metric"], r["observations"]) for r in alerts] == [("V2", "cost_rise", 1.0, 1)]
