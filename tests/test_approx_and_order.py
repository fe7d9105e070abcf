"""Approximate queries within their bounds; out-of-order rows against a brute-force walk."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainyard.plans import analytics
from chainyard.plans.extracts import build_extracts
from chainyard.plans.validation import approx_key_cardinality
from chainyard.schema import TABLE_EXTRACT, TABLES


def test_out_of_order_matches_brute_force(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/aug_feed.parquet")
    rows = sorted(feed.select("feed_row", "shipment_id", "event_timestamp").collect())
    seen, expected = None, set()
    for r in rows:
        t = r["event_timestamp"]
        if t is not None and seen is not None and (seen - t).total_seconds() > 86400:
            expected.add((r["feed_row"], int((seen - t).total_seconds() // 1)))
        if t is not None and (seen is None or t > seen):
            seen = t
    for blocks in (1, 5, 64):
        got = {(r["feed_row"], r["lag_seconds"]) for r in analytics.out_of_order_rows(feed, blocks=blocks).collect()}
        assert got == expected


def test_approx_counts_within_five_percent(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/aug_feed.parquet")
    exact = {r[0]: r[1] for r in feed.filter("vendor_id IS NOT NULL").groupBy("vendor_id")
             .agg(F.countDistinct("sku_id")).collect()}
    approx = {r[0]: r[1] for r in analytics.approx_skus_per_vendor(feed).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    extracts = build_extracts(feed, spark.read.parquet(f"{sf001}/po_feed.parquet"))
    est = {r["table_name"]: r["approx_keys"] for r in approx_key_cardinality(extracts).collect()}
    for spec in TABLES:
        keys = extracts[TABLE_EXTRACT[spec.name]].select(*spec.key).distinct().count()
        assert abs(est[spec.name] - keys) <= 0.05 * keys


def test_heavy_skus_and_quantile_ranks(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/aug_feed.parquet")
    n = feed.count()
    heavy = {r["sku_id"]: r["approx_rows"] for r in analytics.heavy_skus(feed).collect()}
    exact = {r[0]: r[1] for r in feed.filter("sku_id IS NOT NULL").groupBy("sku_id").count().collect()}
    assert "SKU0" in heavy and len(heavy) <= 20
    assert all(s in heavy for s, c in exact.items() if c >= 0.05 * n)
    assert all(abs(heavy[s] - exact[s]) <= 0.001 * n for s in heavy)
    for r in analytics.approx_delay_quantiles(feed).collect():
        values = sorted(x[0] for x in feed.filter(F.col("shipping_carrier") == r["shipping_carrier"])
                        .select("delay_hours").dropna().collect())
        m = len(values)
        assert m == r["rows"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - q * m) <= 0.01 * m + 1 for rank in ranks)
