"""Streaming jobs over the augmented feed.

Each job starts one Structured Streaming query with an available-now
trigger (it processes what has arrived, then stops) and a checkpoint, so
calling it again after a stop, or after new files arrive, resumes from the
recorded progress. Each returns the job's current result read from its
output, which after the whole feed has streamed equals the batch answer.

Keyed state lives in Spark's state store: the streaming aggregations below
keep one row per key (first row, latest row, running totals), and emit only
changed keys each batch (update mode) to a ``ChangelogTable``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.streaming.feeds import ChangelogTable, feed_stream, run_to_end


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads and writes."""

    source: str
    output: str
    checkpoint: str
    file_pattern: str | None = None
    max_files_per_trigger: int | None = None


def _stream(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return feed_stream(spark, paths.source, paths.file_pattern, paths.max_files_per_trigger)


# Every this many micro-batches, a changelog is compacted into a base partition.
COMPACT_EVERY = 50


def _run_changelog(agg: DataFrame, table: ChangelogTable, checkpoint: str) -> None:
    every = COMPACT_EVERY

    def sink(changes: DataFrame, batch_id: int) -> None:
        table.write_batch(changes, batch_id)
        if every and batch_id > 0 and batch_id % every == 0:
            table.compact(batch_id)

    query = (agg.writeStream.outputMode("update")
             .foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)


LATEST_SCHEMA = "shipment_id string, order_id string, status string, event_timestamp timestamp_ntz, feed_row bigint"


def shipment_dedup(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """First event row of each shipment that names an order; NULL status becomes 'pending'.

    The state keeps, per shipment, the row with the smallest feed_row seen;
    as the feed arrives in feed order, that is the first row and it is
    written once.
    """
    rows = (_stream(spark, paths).filter(F.col("order_id").isNotNull() & F.col("shipment_id").isNotNull())
            .withColumn("status", F.coalesce(F.col("status"), F.lit("pending"))))
    first = rows.groupBy("shipment_id").agg(
        F.min(F.struct("feed_row", "order_id", "status", "event_timestamp")).alias("_f"))
    changes = first.select("shipment_id", "_f.order_id", "_f.status", "_f.event_timestamp", "_f.feed_row")
    table = ChangelogTable(spark, paths.output, ["shipment_id"])
    _run_changelog(changes, table, paths.checkpoint)
    return table.current(LATEST_SCHEMA)


def latest_status(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each shipment's latest row by event time (ties by feed_row), late rows included."""
    rows = _stream(spark, paths).filter(F.col("shipment_id").isNotNull())
    latest = rows.groupBy("shipment_id").agg(F.max(F.struct(
        F.col("event_timestamp").isNotNull().alias("_has_time"), F.col("event_timestamp").alias("_time"),
        F.col("feed_row").alias("_row"), "order_id", "status", "event_timestamp", "feed_row")).alias("_l"))
    changes = latest.select("shipment_id", "_l.order_id", "_l.status", "_l.event_timestamp", "_l.feed_row")
    table = ChangelogTable(spark, paths.output, ["shipment_id"])
    _run_changelog(changes, table, paths.checkpoint)
    return table.current(LATEST_SCHEMA)


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row's values and of where it holds NULL, which hashing skips."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(salt), nulls, *columns).alias(f"_digest_{salt}") for salt in (1, 2)]


def daily_carrier_delays(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Running daily delay totals per carrier by event day; repeated rows count once; none dropped as late.

    Rows that agree in every column but feed_row are repeats. No watermark may
    end their state, since late rows must count, so the state holds 16 bytes per
    distinct counted row, a digest of its values.
    """
    src = _stream(spark, paths)
    counted = src.filter(F.col("status").isin("delivered", "delayed")
                         & F.col("shipping_carrier").isNotNull() & F.col("event_timestamp").isNotNull())
    digest = row_digest([c for c in src.columns if c != "feed_row"])
    distinct = (counted.select("event_timestamp", "shipping_carrier", "delay_hours", *digest)
                .dropDuplicates(["_digest_1", "_digest_2"]))
    totals = distinct.groupBy(F.to_date("event_timestamp").alias("day"), "shipping_carrier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("delay_hours").alias("delay_rows"),
        F.sum("delay_hours").alias("total_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
    table = ChangelogTable(spark, paths.output, ["day", "shipping_carrier"])
    _run_changelog(totals, table, paths.checkpoint)
    return table.current("day date, shipping_carrier string, rows bigint, delay_rows bigint, "
                         "total_delay_hours double, max_delay_hours double")


def shipment_orphans(spark: SparkSession, paths: StreamPaths, po_feed: DataFrame) -> DataFrame:
    """Streamed rows whose order_id names no po_id of the PO feed (a stream-static anti join).

    Appended by the file sink, whose commit log makes each row land once
    across restarts.
    """
    known = po_feed.select(F.col("po_id").alias("_po")).where(F.col("_po").isNotNull()).distinct()
    rows = _stream(spark, paths).filter(F.col("order_id").isNotNull())
    flagged = rows.join(known, rows["order_id"] == known["_po"], "left_anti").select(
        "feed_row", "shipment_id", "order_id")
    query = (flagged.writeStream.format("parquet").outputMode("append")
             .option("path", paths.output).option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(paths.output)


def telemetry_snapshot(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Append every streamed row, unchanged, to a folder split by event date; rows per date.

    The file sink's commit log gives exactly-once output across stops and
    restarts; rows without an event time land in the NULL split.
    """
    rows = _stream(spark, paths).withColumn("event_date", F.to_date("event_timestamp"))
    query = (rows.writeStream.format("parquet").outputMode("append").partitionBy("event_date")
             .option("path", paths.output).option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    snapshot = spark.read.parquet(paths.output)
    return snapshot.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def reorder_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Warehouse/SKU pairs whose latest reading is at or below the reorder point.

    The state keeps each pair's latest reading (greatest event time, ties by
    feed_row); every changed pair is logged with its alert flag, so a pair
    whose latest reading recovers leaves the alert set.
    """
    rows = _stream(spark, paths).filter(
        F.col("warehouse_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("event_timestamp").isNotNull()
        & F.col("stock_available").isNotNull() & F.col("reorder_point").isNotNull())
    latest = rows.groupBy("warehouse_id", "sku_id").agg(F.max(F.struct(
        "event_timestamp", "feed_row", "stock_available", "reorder_point", "safety_stock")).alias("_l"))
    changes = latest.select(
        "warehouse_id", "sku_id", "_l.stock_available", "_l.reorder_point", "_l.safety_stock",
        "_l.event_timestamp",
        (F.col("_l.stock_available") < F.col("_l.safety_stock")).alias("below_safety"),
        (F.col("_l.stock_available") <= F.col("_l.reorder_point")).alias("alerting"),
    )
    table = ChangelogTable(spark, paths.output, ["warehouse_id", "sku_id"])
    _run_changelog(changes, table, paths.checkpoint)
    current = table.current("warehouse_id string, sku_id string, stock_available bigint, reorder_point bigint, "
                            "safety_stock bigint, event_timestamp timestamp_ntz, below_safety boolean, "
                            "alerting boolean")
    return current.filter("alerting").drop("alerting")
