"""Analytics over the feeds: shipment state, conflicts, vendors, demand, distances.

Every query is a single DataFrame plan. Aggregations are hash (or, for
struct-valued maxima, sort) aggregates with map-side combining, so a vendor
or SKU that holds a large share of the rows is reduced inside each map task
before the shuffle. "Latest row" picks use ``max`` over a struct whose
leading fields are the ordering (event time present, event time, feed row),
which keeps the whole choice in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainyard.functions.calendar import day_of_month, iso_week, iso_year, month_of_year, promotion_flag
from chainyard.functions.geo import haversine_km
from chainyard.operators.dedup import keep_first
from chainyard.operators.joins import left_enrich
from chainyard.plans.extracts import extract_demand, extract_inventory


def _latest_struct(*payload: str):
    """Ordering struct for 'latest event': time present, then time, then feed row."""
    return F.struct(
        F.col("event_timestamp").isNotNull().alias("_has_time"),
        F.col("event_timestamp").alias("_time"),
        F.col("feed_row").alias("_row"),
        *[F.col(c) for c in payload],
    )


def shipment_latest_status(aug: DataFrame) -> DataFrame:
    """Each shipment's latest row by event time (NULL times lowest, ties by feed row), with its row count."""
    grouped = (
        aug.filter(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(F.max(_latest_struct("order_id", "status", "event_timestamp", "feed_row")).alias("_l"),
             F.count(F.lit(1)).alias("rows"))
    )
    return grouped.select("shipment_id", "_l.order_id", "_l.status", "_l.event_timestamp", "_l.feed_row", "rows")


def shipment_timeline(aug: DataFrame) -> DataFrame:
    """Ordered statuses per shipment (repeated rows once), with first and last event times."""
    cols = [c for c in aug.columns if c != "feed_row"]
    events = (
        aug.filter(F.col("shipment_id").isNotNull())
        .groupBy(*cols).agg(F.min("feed_row").alias("feed_row"))
    )
    ordered = F.sort_array(F.collect_list(F.struct(
        F.col("event_timestamp").isNull().alias("_no_time"),
        F.col("event_timestamp").alias("_time"),
        F.col("feed_row").alias("_row"),
        F.col("status").alias("status"),
    )))
    grouped = events.groupBy("shipment_id").agg(
        ordered.alias("_events"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    return grouped.select(
        "shipment_id",
        F.transform("_events", lambda e: e["status"]).alias("statuses"),
        "first_event", "last_event",
        F.size("_events").cast("bigint").alias("events"),
    )


def out_of_order_rows(aug: DataFrame, tolerance_seconds: int = 86_400, blocks: int | None = None,
                      rows_per_block: int = 2_000_000) -> DataFrame:
    """Rows whose event time is more than ``tolerance_seconds`` behind the latest time already seen.

    "Seen" is the greatest non-NULL event time among rows with smaller
    feed_row. A running maximum over the whole feed is computed in two
    distributed levels instead of one single-task window: rows are cut into
    ranges of feed_row (blocks, about ``rows_per_block`` rows each, at least
    as many as shuffle partitions); each block gets its maximum (one row per
    block) and the maximum of all earlier blocks (a running window over
    those few rows, broadcast back); within a block a running window
    partitioned by block adds the earlier rows of the same block.
    """
    spark = aug.sparkSession
    rows = aug.select("feed_row", "shipment_id", "event_timestamp")
    stats = rows.agg(F.min("feed_row").alias("lo"), F.max("feed_row").alias("hi"),
                     F.count(F.lit(1)).alias("n")).first()
    if stats["n"] == 0:
        return rows.withColumn("lag_seconds", F.lit(None).cast("bigint")).limit(0)
    if blocks is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        blocks = max(parts, -(-stats["n"] // rows_per_block))
    width = max(1, -(-(stats["hi"] - stats["lo"] + 1) // blocks))
    with_block = rows.withColumn("_block", F.floor((F.col("feed_row") - F.lit(stats["lo"])) / F.lit(width)).cast("int"))
    block_max = with_block.groupBy("_block").agg(F.max("event_timestamp").alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_block", F.max("_block_max").over(earlier).alias("_before"))
    within = Window.partitionBy("_block").orderBy("feed_row").rowsBetween(Window.unboundedPreceding, -1)
    walked = (
        with_block.join(F.broadcast(prefix), "_block")
        .withColumn("_seen", F.greatest(F.col("_before"), F.max("event_timestamp").over(within)))
    )
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("_seen"))
    return (
        walked.filter(F.col("event_timestamp").isNotNull() & F.col("_seen").isNotNull())
        .filter(lag_micros > F.lit(tolerance_seconds * 1_000_000))
        .select("feed_row", "shipment_id", "event_timestamp",
                F.floor(lag_micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))
    )


def shipment_distance_km(aug: DataFrame) -> DataFrame:
    """Great-circle distance of every row with four valid coordinates."""
    valid = (
        F.col("origin_lat").between(-90, 90) & F.col("destination_lat").between(-90, 90)
        & F.col("origin_lng").between(-180, 180) & F.col("destination_lng").between(-180, 180)
    )
    return aug.filter(valid).select(
        "feed_row", "shipment_id",
        haversine_km(F.col("origin_lat"), F.col("origin_lng"),
                     F.col("destination_lat"), F.col("destination_lng")).alias("distance_km"),
    )


def vendor_performance(aug: DataFrame) -> DataFrame:
    """Per vendor: POs, shipments, deliveries judged on time, mean defect rate and cost."""
    vendors = aug.filter(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.countDistinct("po_id").alias("pos"),
        F.countDistinct("shipment_id").alias("shipments"),
        F.avg(F.when(F.col("defect_rate").between(0, 1), F.col("defect_rate"))).alias("mean_defect_rate"),
        F.avg(F.when(F.col("manufacturing_costs") >= 0, F.col("manufacturing_costs"))).alias("mean_manufacturing_cost"),
    )
    latest = (
        aug.filter(F.col("shipment_id").isNotNull()).groupBy("shipment_id")
        .agg(F.max(_latest_struct("vendor_id", "status", "actual_delivery_date", "promised_delivery_date")).alias("_l"))
        .select("_l.vendor_id", "_l.status", "_l.actual_delivery_date", "_l.promised_delivery_date")
    )
    done = latest.filter(
        F.col("vendor_id").isNotNull() & F.col("status").isin("delivered", "delayed")
        & F.col("actual_delivery_date").isNotNull() & F.col("promised_delivery_date").isNotNull()
    ).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("actual_delivery_date") <= F.col("promised_delivery_date")).alias("_on_time"),
    )
    joined = vendors.join(done, "vendor_id", "left")
    return joined.select(
        "vendor_id", "pos", "shipments",
        F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint").alias("delivered"),
        (F.col("_on_time") / F.col("delivered")).alias("on_time_rate"),
        "mean_defect_rate", "mean_manufacturing_cost",
    )


def reorder_alerts(aug: DataFrame) -> DataFrame:
    """Kept inventory readings (first per warehouse and SKU) at or below their reorder point."""
    kept = keep_first(extract_inventory(aug), ["warehouse_id", "sku_id"])
    return kept.filter(
        F.col("stock_available").isNotNull() & F.col("reorder_point").isNotNull()
        & (F.col("stock_available") <= F.col("reorder_point"))
    ).select(
        "warehouse_id", "sku_id", "stock_available", "reorder_point", "safety_stock",
        (F.col("reorder_point") - F.col("stock_available")).alias("shortfall"),
        (F.col("stock_available") < F.col("safety_stock")).alias("below_safety"),
    )


def vendor_attribute_conflicts(aug: DataFrame) -> DataFrame:
    """How much each vendor's name, defect rate and lead time vary across the feed."""
    tuples = (
        aug.filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", "supplier_name", "defect_rate", "lead_time_days")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return tuples.groupBy("vendor_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.array_sort(F.collect_set("supplier_name")).alias("names"),
        F.min("defect_rate").alias("defect_rate_min"),
        F.max("defect_rate").alias("defect_rate_max"),
        F.countDistinct("lead_time_days").alias("lead_times"),
        F.count(F.lit(1)).alias("tuples"),
    )


def po_fanout(aug: DataFrame, pos: DataFrame) -> DataFrame:
    """PO feed rows matched by two or more distinct (inspection result, cost) triples."""
    matches = (
        aug.groupBy("po_id", "inspection_results", "manufacturing_costs").agg(F.lit(1).alias("_t"))
        .groupBy("po_id").agg(F.count(F.lit(1)).alias("matches"))
    )
    joined = left_enrich(pos.select("feed_row", "po_id"), matches, ["po_id"])
    return joined.filter(F.col("matches") >= 2).select("feed_row", "po_id", "matches")


def unmatched_purchase_orders(aug: DataFrame, pos: DataFrame) -> DataFrame:
    """po_id values found in one feed only (NULL matches NULL), with their row counts there."""
    a = aug.groupBy("po_id").agg(F.count(F.lit(1)).alias("_aug_rows"))
    p = pos.groupBy(F.col("po_id").alias("_p_id")).agg(F.count(F.lit(1)).alias("_po_rows"))
    both = a.join(p, a["po_id"].eqNullSafe(p["_p_id"]), "full")
    side = F.when(F.col("_aug_rows").isNull(), "po_feed_only").when(F.col("_po_rows").isNull(), "aug_feed_only")
    return both.select(F.coalesce("po_id", "_p_id").alias("po_id"), side.alias("side"),
                       F.coalesce("_aug_rows", "_po_rows").alias("rows")).filter(F.col("side").isNotNull())


def warehouse_location_mismatch(aug: DataFrame, warehouse_list: DataFrame) -> DataFrame:
    """Feed (warehouse, location) pairs the shipped list does not hold, with the listed locations."""
    pairs = (
        aug.filter(F.col("warehouse_id").isNotNull() & F.col("location").isNotNull())
        .groupBy("warehouse_id", "location").agg(F.count(F.lit(1)).alias("rows"))
    )
    listed_pairs = warehouse_list.select("warehouse_id", "location").filter(F.col("location").isNotNull())
    missing = pairs.join(listed_pairs, ["warehouse_id", "location"], "left_anti")
    listed = listed_pairs.groupBy("warehouse_id").agg(F.array_sort(F.collect_set("location")).alias("listed"))
    return missing.join(listed, "warehouse_id", "left").select(
        "warehouse_id", "location",
        F.coalesce(F.col("listed"), F.array().cast("array<string>")).alias("listed"),
        "rows",
    )


def product_type_conflicts(aug: DataFrame, product_list: DataFrame) -> DataFrame:
    """SKUs whose type varies in the feed, disagrees with the shipped list, or that the list lacks."""
    feed = aug.filter(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.array_sort(F.collect_set("product_type")).alias("feed_types"))
    listing = product_list.filter(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.array_sort(F.collect_set("product_type")).alias("list_types"), F.lit(True).alias("listed"))
    joined = feed.join(listing, "sku_id", "left").select(
        "sku_id", "feed_types",
        F.coalesce(F.col("list_types"), F.array().cast("array<string>")).alias("list_types"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )
    return joined.filter(~F.col("listed") | (F.size(F.array_union("feed_types", "list_types")) >= 2))


def demand_readings(aug: DataFrame) -> DataFrame:
    """Demand readings as the demand load keeps them: first row per (date, sku_id)."""
    return keep_first(extract_demand(aug), ["date", "sku_id"])


def demand_calendar_features(aug: DataFrame) -> DataFrame:
    """Distinct demand readings with day, ISO week, month and promotion flag."""
    d = extract_demand(aug)
    return d.select(
        "date", "sku_id", "price", "discount_percent", "competitor_price", "web_traffic", "units_sold",
        day_of_month("date").cast("int").alias("day"),
        iso_week("date").cast("int").alias("iso_week"),
        month_of_year("date").cast("int").alias("month"),
        promotion_flag("discount_percent").cast("int").alias("promotions"),
    )


def weekly_demand(aug: DataFrame) -> DataFrame:
    """Units sold per SKU and ISO week from the kept demand readings, with promotion days."""
    kept = demand_readings(aug).filter(F.col("date").isNotNull() & F.col("sku_id").isNotNull())
    return kept.groupBy(
        "sku_id", iso_year("date").cast("int").alias("iso_year"), iso_week("date").cast("int").alias("iso_week"),
    ).agg(
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("discount_percent") > 0).alias("promo_days"),
    )


def approx_skus_per_vendor(aug: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct SKUs per vendor (HyperLogLog++)."""
    return aug.filter(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.approx_count_distinct("sku_id", rsd).cast("double").alias("approx_skus"))


def approx_delay_quantiles(aug: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay hours per carrier."""
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy)
    grouped = (
        aug.filter(F.col("shipping_carrier").isNotNull() & F.col("delay_hours").isNotNull())
        .groupBy("shipping_carrier").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    )
    return grouped.select("shipping_carrier", "rows", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_skus(aug: DataFrame, top: int = 20) -> DataFrame:
    """The SKUs on the most feed rows, with their row counts (a top-k report).

    Counts are exact: a partial hash aggregate per map task, then a
    distributed top-k (each partition keeps its own ``top`` before the merge).
    """
    counts = aug.filter(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.count(F.lit(1)).cast("double").alias("approx_rows"))
    return counts.orderBy(F.desc("approx_rows"), F.asc("sku_id")).limit(top)


def carrier_performance(aug: DataFrame) -> DataFrame:
    """Per carrier: shipments, deliveries, on-time share, mean delay and mean cost.

    A shipment counts for the carrier of its latest row (by event time);
    delivered shipments are those whose latest status is exactly delivered
    or delayed with both delivery and promised dates; delay and cost means
    cover the carrier's rows with non-negative values.
    """
    carriers = aug.filter(F.col("shipping_carrier").isNotNull()).groupBy("shipping_carrier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(F.col("delay_hours") >= 0, F.col("delay_hours"))).alias("mean_delay_hours"),
        F.avg(F.when(F.col("shipping_cost") >= 0, F.col("shipping_cost"))).alias("mean_shipping_cost"),
    )
    latest = (
        aug.filter(F.col("shipment_id").isNotNull()).groupBy("shipment_id")
        .agg(F.max(_latest_struct("shipping_carrier", "status", "actual_delivery_date",
                                  "promised_delivery_date")).alias("_l"))
        .select("_l.shipping_carrier", "_l.status", "_l.actual_delivery_date", "_l.promised_delivery_date")
        .filter(F.col("shipping_carrier").isNotNull())
    )
    outcomes = latest.groupBy("shipping_carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("status").isin("delivered", "delayed") & F.col("actual_delivery_date").isNotNull()
                   & F.col("promised_delivery_date").isNotNull()).alias("delivered"),
        F.count_if(F.col("status").isin("delivered", "delayed")
                   & (F.col("actual_delivery_date") <= F.col("promised_delivery_date"))).alias("_on_time"),
    )
    joined = carriers.join(outcomes, "shipping_carrier", "left")
    return joined.select(
        "shipping_carrier", "rows",
        F.coalesce(F.col("shipments"), F.lit(0)).cast("bigint").alias("shipments"),
        F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint").alias("delivered"),
        F.try_divide("_on_time", "delivered").alias("on_time_rate"),
        "mean_delay_hours", "mean_shipping_cost",
    )
