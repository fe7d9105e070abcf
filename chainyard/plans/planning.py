"""Planning jobs: replenishment, vendor risk and delivery routes.

All three are DataFrame plans over the feeds: aggregates per SKU, vendor
or warehouse, joins on those keys, and windows partitioned by a depot and
day. Nothing is collected and no pairs are enumerated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainyard.functions.geo import haversine_km
from chainyard.plans.analytics import demand_readings

# ----------------------------------------------------------------- replenishment


def replenishment_policy(aug: DataFrame, pos: DataFrame, service_z: float = 1.65,
                         review_days: int = 7) -> DataFrame:
    """Recommended safety stock, reorder point and order quantity per warehouse and SKU.

    - Demand per SKU: the kept daily readings (first per date and SKU),
      negative units counted as 0. The rate is units per calendar day over
      the SKU's observed span, days without a reading counting as 0; the
      daily standard deviation follows from the same sums.
    - A SKU's demand is spread evenly over the warehouses stocking it (the
      feed has demand per SKU only).
    - Lead time per SKU: median promised lead time of its purchase orders,
      else the median vendor lead time on its feed rows, else the overall
      median (medians from a quantile sketch).
    - Current stock: each pair's latest inventory reading by event time.
    - safety = z * sigma * sqrt(lead); reorder point = rate * lead + safety;
      order up to reorder point + rate * review_days when the stock
      position (available + in transit) is at or below the reorder point.
    """
    readings = demand_readings(aug).filter(F.col("date").isNotNull() & F.col("sku_id").isNotNull()
                                           & F.col("units_sold").isNotNull())
    units = F.greatest(F.col("units_sold"), F.lit(0)).cast("double")
    span = (F.datediff(F.max("date"), F.min("date")) + 1).cast("double")
    demand = readings.groupBy("sku_id").agg(
        (F.sum(units) / span).alias("daily_demand"),
        (F.sum(units * units) / span).alias("_sq"),
    ).withColumn("_var", F.greatest(F.col("_sq") - F.col("daily_demand") ** 2, F.lit(0.0)))

    promised = pos.filter(F.col("sku_id").isNotNull()).select(
        "sku_id", F.datediff("promised_delivery_date", "po_date").alias("_lead")).filter("_lead >= 0")
    # Medians come from a fixed-size quantile sketch, combined map-side, so a SKU
    # with a large share of the rows never holds all its values in one task.
    po_lead = promised.groupBy("sku_id").agg(F.percentile_approx("_lead", 0.5, 10_000).alias("_po_lead"))
    vendor_lead = (aug.filter(F.col("sku_id").isNotNull() & (F.col("lead_time_days") >= 0))
                   .groupBy("sku_id").agg(F.percentile_approx("lead_time_days", 0.5, 10_000).alias("_vendor_lead")))
    overall_lead = promised.agg(F.percentile_approx("_lead", 0.5, 10_000)).first()[0] or 0.0

    latest = (aug.filter(F.col("warehouse_id").isNotNull() & F.col("sku_id").isNotNull()
                         & F.col("stock_available").isNotNull())
              .groupBy("warehouse_id", "sku_id")
              .agg(F.max(F.struct(F.col("event_timestamp").isNotNull().alias("_t"), "event_timestamp", "feed_row",
                                  "stock_available", "in_transit_qty", "reorder_point", "safety_stock")).alias("_l")))
    stock = latest.select("warehouse_id", "sku_id", "_l.stock_available", "_l.in_transit_qty",
                          F.col("_l.reorder_point").alias("current_reorder_point"),
                          F.col("_l.safety_stock").alias("current_safety_stock"))
    spread = stock.withColumn("_share", F.lit(1.0) / F.count(F.lit(1)).over(Window.partitionBy("sku_id")))

    joined = (spread.join(demand, "sku_id", "left").join(po_lead, "sku_id", "left")
              .join(vendor_lead, "sku_id", "left"))
    rate = F.coalesce(F.col("daily_demand"), F.lit(0.0)) * F.col("_share")
    sigma = F.sqrt(F.coalesce(F.col("_var"), F.lit(0.0)) * F.col("_share"))
    lead = F.coalesce(F.col("_po_lead"), F.col("_vendor_lead"), F.lit(float(overall_lead))).cast("double")
    planned = joined.select(
        "warehouse_id", "sku_id", rate.alias("daily_demand"), sigma.alias("demand_std"), lead.alias("lead_time_days"),
        "stock_available", "in_transit_qty", "current_reorder_point", "current_safety_stock",
    )
    safety = F.ceil(F.lit(service_z) * F.col("demand_std") * F.sqrt(F.col("lead_time_days")))
    reorder = F.ceil(F.col("daily_demand") * F.col("lead_time_days")) + F.col("safety_stock")
    position = F.col("stock_available") + F.coalesce(F.col("in_transit_qty"), F.lit(0))
    target = F.col("reorder_point") + F.ceil(F.col("daily_demand") * F.lit(review_days))
    return (
        planned.withColumn("safety_stock", safety.cast("bigint"))
        .withColumn("reorder_point", reorder.cast("bigint"))
        .withColumn("stock_position", position.cast("bigint"))
        .withColumn("order_qty", F.when(F.col("stock_position") <= F.col("reorder_point"),
                                        F.greatest(target - F.col("stock_position"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint"))
        .select("warehouse_id", "sku_id", "daily_demand", "demand_std", "lead_time_days", "safety_stock",
                "reorder_point", "stock_position", "order_qty", "current_safety_stock", "current_reorder_point")
    )


# ----------------------------------------------------------------- vendor risk


def _clean(col: Column) -> Column:
    return F.lower(F.trim(col))


def vendor_risk_alerts(aug: DataFrame, pos: DataFrame, min_on_time: float = 0.5, max_defect_rate: float = 0.02,
                       max_fail_share: float = 0.15, max_cost_rise: float = 0.10, max_late_share: float = 0.3,
                       recent_days: int = 90) -> DataFrame:
    """One row per vendor and triggered alert: alert, metric, threshold, observations.

    Alerts (thresholds are parameters):
    - ``on_time``: share of delivered shipments (latest row each) on or
      before the promised date below ``min_on_time``;
    - ``defect_rate``: mean in-range defect rate above ``max_defect_rate``;
    - ``inspection_failures``: share of POs whose last inspection reads
      'fail' (any case or spacing) above ``max_fail_share``;
    - ``cost_rise``: mean unit cost of the last ``recent_days`` of PO dates
      above the earlier mean by more than ``max_cost_rise``;
    - ``late_promises``: share of the vendor's PO feed rows promising
      delivery later than the vendor's median stated lead time above
      ``max_late_share``.
    ``observations`` says how much an alert rests on; small vendors are not left out.
    """
    vendors = aug.filter(F.col("vendor_id").isNotNull())
    latest = (vendors.filter(F.col("shipment_id").isNotNull()).groupBy("shipment_id")
              .agg(F.max(F.struct(F.col("event_timestamp").isNotNull().alias("_t"), "event_timestamp", "feed_row",
                                  "vendor_id", "status", "actual_delivery_date", "promised_delivery_date")).alias("_l"))
              .select("_l.*"))
    on_time = (latest.filter(F.col("status").isin("delivered", "delayed") & F.col("actual_delivery_date").isNotNull()
                             & F.col("promised_delivery_date").isNotNull())
               .groupBy("vendor_id").agg(
                   F.avg((F.col("actual_delivery_date") <= F.col("promised_delivery_date")).cast("double")).alias("m"),
                   F.count(F.lit(1)).alias("n"))
               .select("vendor_id", F.lit("on_time").alias("alert"), "m", F.lit(min_on_time).alias("t"), "n",
                       (F.col("m") < F.lit(min_on_time)).alias("hit")))
    defects = (vendors.filter(F.col("defect_rate").between(0, 1)).groupBy("vendor_id")
               .agg(F.avg("defect_rate").alias("m"), F.count(F.lit(1)).alias("n"))
               .select("vendor_id", F.lit("defect_rate").alias("alert"), "m", F.lit(max_defect_rate).alias("t"), "n",
                       (F.col("m") > F.lit(max_defect_rate)).alias("hit")))
    last_per_po = (vendors.filter(F.col("po_id").isNotNull()).groupBy("po_id")
                   .agg(F.max(F.struct("feed_row", "vendor_id", "inspection_results")).alias("_l")).select("_l.*"))
    fails = (last_per_po.filter(F.col("inspection_results").isNotNull()).groupBy("vendor_id")
             .agg(F.avg((_clean(F.col("inspection_results")) == "fail").cast("double")).alias("m"),
                  F.count(F.lit(1)).alias("n"))
             .select("vendor_id", F.lit("inspection_failures").alias("alert"), "m",
                     F.lit(max_fail_share).alias("t"), "n", (F.col("m") > F.lit(max_fail_share)).alias("hit")))
    costed = vendors.filter((F.col("manufacturing_costs") >= 0) & F.col("po_date").isNotNull())
    last_day = costed.agg(F.max("po_date")).first()[0]
    if last_day is not None:
        recent = F.col("po_date") > F.date_sub(F.lit(last_day), recent_days)
        rise = (costed.groupBy("vendor_id").agg(
            F.avg(F.when(recent, F.col("manufacturing_costs"))).alias("_new"),
            F.avg(F.when(~recent, F.col("manufacturing_costs"))).alias("_old"),
            F.count_if(recent).alias("n"))
            .select("vendor_id", F.lit("cost_rise").alias("alert"),
                    (F.try_divide("_new", "_old") - 1).alias("m"), F.lit(max_cost_rise).alias("t"), "n",
                    (F.try_divide("_new", "_old") - 1 > F.lit(max_cost_rise)).alias("hit")))
    else:
        rise = None
    stated = (vendors.filter(F.col("lead_time_days") >= 0).groupBy("vendor_id")
              .agg(F.percentile_approx("lead_time_days", 0.5, 10_000).alias("_stated")))
    promises = (pos.filter(F.col("vendor_id").isNotNull()).join(stated, "vendor_id")
                .withColumn("_late", F.datediff("promised_delivery_date", "po_date") > F.col("_stated"))
                .filter(F.col("_late").isNotNull())
                .groupBy("vendor_id").agg(F.avg(F.col("_late").cast("double")).alias("m"), F.count(F.lit(1)).alias("n"))
                .select("vendor_id", F.lit("late_promises").alias("alert"), "m", F.lit(max_late_share).alias("t"), "n",
                        (F.col("m") > F.lit(max_late_share)).alias("hit")))
    parts = [on_time, defects, fails, promises] + ([rise] if rise is not None else [])
    alerts = parts[0]
    for p in parts[1:]:
        alerts = alerts.unionByName(p)
    return (alerts.filter(F.col("hit"))
            .select("vendor_id", "alert", F.col("m").alias("metric"), F.col("t").alias("threshold"),
                    F.col("n").cast("bigint").alias("observations")))


# ----------------------------------------------------------------- routes

OPEN_STATUSES = ("pending", "in_transit")


def route_plan(aug: DataFrame, warehouse_list: DataFrame, stops_per_route: int = 8,
               hub_cell_degrees: float = 1.0, horizon: str = "week") -> DataFrame:
    """Multi-stop routes for open shipments, with cross-dock consolidation flags.

    Open shipments are those whose latest row (by event time) has status
    pending or in transit (case and spacing ignored) and valid coordinates.
    Each warehouse's depot point is the median origin of its rows. Open
    shipments are grouped by depot, carrier and
    dispatch period (the event date truncated to ``horizon``), ordered by bearing from the depot (a
    sweep) and cut into routes of at most ``stops_per_route`` stops, which
    keeps each route in one angular sector. Legs are great-circle
    distances; the route total includes the return to the depot. A stop is
    a cross-dock candidate when shipments from two or more depots head to
    the same destination cell (``hub_cell_degrees`` wide) on that day.
    """
    status = F.regexp_replace(_clean(F.col("status")), r"\s+", "_")
    latest = (aug.filter(F.col("shipment_id").isNotNull()).groupBy("shipment_id")
              .agg(F.max(F.struct(F.col("event_timestamp").isNotNull().alias("_t"), F.col("event_timestamp"),
                                  "feed_row", "status", "warehouse_id", "shipping_carrier", "origin_lat",
                                  "origin_lng", "destination_lat", "destination_lng")).alias("_l"))
              .select("shipment_id", "_l.*"))
    valid = (F.col("origin_lat").between(-90, 90) & F.col("destination_lat").between(-90, 90)
             & F.col("origin_lng").between(-180, 180) & F.col("destination_lng").between(-180, 180))
    open_rows = latest.filter(status.isin(*OPEN_STATUSES) & valid & F.col("event_timestamp").isNotNull())
    listed = warehouse_list.filter(F.col("warehouse_id").isNotNull()).select("warehouse_id").distinct() \
        .withColumn("depot_listed", F.lit(True))
    depots = (aug.filter(F.col("origin_lat").between(-90, 90) & F.col("origin_lng").between(-180, 180))
              .groupBy(F.coalesce("warehouse_id", F.lit("")).alias("warehouse_id"))
              .agg(F.percentile_approx("origin_lat", 0.5).alias("depot_lat"),
                   F.percentile_approx("origin_lng", 0.5).alias("depot_lng")))
    open_rows = (open_rows.withColumn("warehouse_id", F.coalesce("warehouse_id", F.lit("")))
                 .join(depots, "warehouse_id"))
    lat1, lat2 = F.radians("depot_lat"), F.radians("destination_lat")
    dlng = F.radians(F.col("destination_lng") - F.col("depot_lng"))
    bearing = F.atan2(F.sin(dlng) * F.cos(lat2), F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(dlng))
    staged = open_rows.select(
        "shipment_id", "warehouse_id",
        F.coalesce("shipping_carrier", F.lit("")).alias("shipping_carrier"),
        F.to_date(F.date_trunc(horizon, "event_timestamp")).alias("dispatch_date"),
        "depot_lat", "depot_lng",
        "destination_lat", "destination_lng", F.degrees(bearing).alias("bearing"),
        F.floor(F.col("destination_lat") / hub_cell_degrees).alias("_cell_lat"),
        F.floor(F.col("destination_lng") / hub_cell_degrees).alias("_cell_lng"),
    )
    depot = ["warehouse_id", "shipping_carrier", "dispatch_date"]
    sweep = Window.partitionBy(*depot).orderBy("bearing", "shipment_id")
    routed = (staged.withColumn("_rn", F.row_number().over(sweep) - 1)
              .withColumn("route_no", (F.floor(F.col("_rn") / stops_per_route) + 1).cast("int"))
              .withColumn("stop_seq", (F.col("_rn") % stops_per_route + 1).cast("int")))
    in_route = Window.partitionBy(*depot, "route_no").orderBy("stop_seq")
    prev_lat = F.coalesce(F.lag("destination_lat").over(in_route), F.col("depot_lat"))
    prev_lng = F.coalesce(F.lag("destination_lng").over(in_route), F.col("depot_lng"))
    legs = routed.withColumn("leg_km", haversine_km(prev_lat, prev_lng, F.col("destination_lat"),
                                                    F.col("destination_lng")))
    is_last = F.col("stop_seq") == F.max("stop_seq").over(Window.partitionBy(*depot, "route_no"))
    back = F.when(is_last, haversine_km(F.col("destination_lat"), F.col("destination_lng"),
                                        F.col("depot_lat"), F.col("depot_lng"))).otherwise(F.lit(0.0))
    totals = legs.withColumn("route_km", F.sum(F.col("leg_km") + back).over(Window.partitionBy(*depot, "route_no")))
    hubs = (staged.groupBy("dispatch_date", "_cell_lat", "_cell_lng")
            .agg(F.countDistinct("warehouse_id").alias("_depots")))
    planned = (totals.join(hubs, ["dispatch_date", "_cell_lat", "_cell_lng"], "left")
               .join(listed, "warehouse_id", "left"))
    return planned.select(
        "warehouse_id", "depot_lat", "depot_lng", "shipping_carrier", "dispatch_date", "route_no", "stop_seq",
        "shipment_id", "destination_lat", "destination_lng", "leg_km", "route_km",
        (F.col("_depots") >= 2).alias("cross_dock"),
        F.coalesce(F.col("depot_listed"), F.lit(False)).alias("depot_listed"),
    )


def sweep_route_count(stops: int, stops_per_route: int) -> int:
    """Number of routes the sweep makes for ``stops`` stops."""
    return math.ceil(stops / stops_per_route) if stops else 0
