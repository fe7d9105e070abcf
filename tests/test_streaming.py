"""Streaming jobs: stopped and restarted runs end with the batch answer, rows once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chainyard.plans import analytics
from chainyard.streaming import jobs as streams
from chainyard.streaming.jobs import StreamPaths
from tests.frames import same_rows, spark_rows


def _split_feed(spark, data_dir, folder, parts=4):
    """Write the feed as ``parts`` files in feed order, to arrive one per batch."""
    feed = spark.read.parquet(f"{data_dir}/aug_feed.parquet")
    bounds = feed.agg(F.min("feed_row"), F.max("feed_row")).first()
    width = (bounds[1] - bounds[0]) // parts + 1
    files = []
    for i in range(parts):
        lo = bounds[0] + i * width
        part = feed.filter((F.col("feed_row") >= lo) & (F.col("feed_row") < lo + width)).coalesce(1)
        out = os.path.join(folder, f"stage-{i}")
        part.write.parquet(out)
        files.append(out)
    return files


def _paths(root, source):
    return StreamPaths(source=source, output=f"{root}/out", checkpoint=f"{root}/ckpt", max_files_per_trigger=1)


def _arrive(files, landing, upto):
    """Move part files into the landing folder (made up for the test: the stream's arrivals)."""
    for i, folder in enumerate(files[:upto]):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(folder, name), target)


def test_restarts_end_with_batch_answers(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 1)  # compact after every batch, to exercise it
    files = _split_feed(spark, sf001, str(tmp_path / "parts"))
    landing = tmp_path / "landing"
    landing.mkdir()
    jobs = {
        "dedup": (streams.shipment_dedup, "dedup"),
        "latest": (streams.latest_status, "latest"),
        "delays": (streams.daily_carrier_delays, "delays"),
        "alerts": (streams.reorder_alerts, "alerts"),
        "snapshot": (streams.telemetry_snapshot, "snapshot"),
    }
    results = {}
    for step in (2, 4):  # first run sees half the files, the restart the rest
        _arrive(files, str(landing), step)
        for key, (job, sub) in jobs.items():
            results[key] = job(spark, _paths(str(tmp_path / sub), str(landing)))
    feed = spark.read.parquet(f"{sf001}/aug_feed.parquet")
    latest = analytics.shipment_latest_status(feed).drop("rows")
    ok, detail = same_rows(spark_rows(results["latest"]), spark_rows(latest))
    assert ok, detail
    first = (feed.filter("order_id IS NOT NULL AND shipment_id IS NOT NULL")
             .groupBy("shipment_id").agg(F.min(F.struct("feed_row", "order_id", "status", "event_timestamp")).alias("f"))
             .select("shipment_id", "f.order_id", F.coalesce("f.status", F.lit("pending")).alias("status"),
                     "f.event_timestamp", "f.feed_row"))
    ok, detail = same_rows(spark_rows(results["dedup"]), spark_rows(first))
    assert ok, detail
    snap = {r["event_date"]: r["rows"] for r in results["snapshot"].collect()}
    assert sum(snap.values()) == feed.count()
    written = spark.read.parquet(str(tmp_path / "snapshot" / "out"))
    assert written.select("feed_row").distinct().count() == feed.count()
    counted = (feed.filter("status IN ('delivered', 'delayed') AND shipping_carrier IS NOT NULL "
                           "AND event_timestamp IS NOT NULL").drop("feed_row").distinct()
               .groupBy(F.to_date("event_timestamp").alias("day"), "shipping_carrier")
               .agg(F.count(F.lit(1)), F.count("delay_hours"), F.sum("delay_hours"), F.max("delay_hours")))
    ok, detail = same_rows(spark_rows(results["delays"]), spark_rows(counted))
    assert ok, detail
    assert results["alerts"].count() > 0


def test_orphan_stream_appends_each_row_once(spark, sf001, tmp_path):
    files = _split_feed(spark, sf001, str(tmp_path / "parts"), parts=3)
    landing = tmp_path / "landing"
    landing.mkdir()
    po = spark.read.parquet(f"{sf001}/po_feed.parquet")
    for step in (1, 3):
        _arrive(files, str(landing), step)
        out = streams.shipment_orphans(spark, _paths(str(tmp_path / "orph"), str(landing)), po)
    feed = spark.read.parquet(f"{sf001}/aug_feed.parquet")
    expected = feed.filter("order_id IS NOT NULL").join(po, feed["order_id"] == po["po_id"], "left_anti") \
        .select("feed_row", "shipment_id", "order_id")
    ok, detail = same_rows(spark_rows(out), spark_rows(expected))
    assert ok, detail


def test_changelog_compaction_keeps_state(spark, tmp_path):
    from chainyard.streaming.feeds import ChangelogTable

    table = ChangelogTable(spark, str(tmp_path / "log"), ["k"])
    schema = "k string, v bigint"
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    table.compact(1)
    assert sorted(map(tuple, table.current(schema).collect())) == [("a", 2), ("b", 1)]
    table.write_batch(spark.createDataFrame([("b", 3), ("c", 1)], schema), 2)
    got = sorted(map(tuple, table.current(schema).collect()))
    assert got == [("a", 2), ("b", 3), ("c", 1)]
    # A replayed batch overwrites its own partition only.
    table.write_batch(spark.createDataFrame([("b", 4), ("c", 1)], schema), 2)
    assert sorted(map(tuple, table.current(schema).collect())) == [("a", 2), ("b", 4), ("c", 1)]
    # Replaying the compacted batch drops its base; the older batches still give the state.
    table.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    assert sorted(map(tuple, table.current(schema).collect())) == [("a", 2), ("b", 4), ("c", 1)]


def test_row_digests_tell_missing_values_apart(spark):
    rows = spark.createDataFrame([("a", None, 1), (None, "a", 1), ("a", None, 2), ("a", None, 1)], "x string, y string, z int")
    digests = rows.select(*streams.row_digest(["x", "y", "z"])).collect()
    assert len(set(digests)) == 3 and digests[0] == digests[3]
    assert all(r[0] != r[1] for r in digests)
