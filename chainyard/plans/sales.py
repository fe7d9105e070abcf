"""Sales totals, stock replays against recorded demand, and monthly forecasts that learn from their errors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainyard.operators.dedup import keep_first
from chainyard.plans.extracts import extract_demand, extract_products
from chainyard.sources.staging import stage

LEAD_DAYS = (7, 14, 28)
#: Pairs simulated side by side; each takes 16 bytes a day.
REPLAY_PAIRS = 1000


def sales_breakdown(aug: DataFrame) -> DataFrame:
    """Units, revenue and promoted units by month and product type, with both subtotals and the total."""
    readings = keep_first(extract_demand(aug), ["date", "sku_id"]).filter(
        "date IS NOT NULL AND sku_id IS NOT NULL AND price >= 0 AND units_sold >= 0"
        " AND coalesce(discount_percent, 0) BETWEEN 0 AND 100")
    types = keep_first(extract_products(aug), ["sku_id"]).select("sku_id", "product_type")
    discount = F.coalesce("discount_percent", F.lit(0.0))
    sold = readings.join(types, "sku_id", "left").select(
        F.trunc("date", "month").alias("month"), "product_type", "units_sold",
        (F.col("units_sold") * F.col("price") * (1 - discount / 100)).alias("revenue"),
        F.when(discount > 0, F.col("units_sold")).otherwise(0).alias("promoted"))
    level = F.element_at(F.array(*map(F.lit, ("month_type", "month", "type", "total"))),
                         (F.grouping_id() + 1).cast("int"))
    return sold.cube("month", "product_type").agg(
        level.alias("level"), F.sum("units_sold").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum("promoted").alias("promo_units"),
    ).select("level", "month", "product_type", "units", "revenue", "promo_units")


def replay_days(demand: np.ndarray, stock: np.ndarray, reorder_point: np.ndarray, safety_stock: np.ndarray,
                lead_days: int) -> dict[str, np.ndarray]:
    """Serve ``demand`` (pairs x days) from stock, ordering up to reorder point plus safety stock.

    Each day orders placed ``lead_days`` earlier arrive, demand is served as far as
    stock reaches, and stock plus open orders is then checked against the reorder point.
    """
    stock = stock.copy()
    placed = np.zeros_like(demand)
    on_order = np.zeros_like(stock)
    served, short_days, orders = np.zeros_like(stock), np.zeros_like(stock), np.zeros_like(stock)
    for day in range(demand.shape[1]):
        if day >= lead_days:
            stock += placed[:, day - lead_days]
            on_order -= placed[:, day - lead_days]
        sold = np.minimum(stock, demand[:, day])
        stock -= sold
        served += sold
        short_days += sold < demand[:, day]
        position = stock + on_order
        gap = np.where(position <= reorder_point, np.maximum(reorder_point + safety_stock - position, 0), 0)
        placed[:, day] = gap
        on_order += gap
        orders += gap > 0
    return {"demanded": demand.sum(axis=1), "served": served, "short_days": short_days, "orders": orders,
            "final_stock": stock}


def replay_stock(aug: DataFrame, sales: DataFrame, lead_days: Sequence[int] = LEAD_DAYS) -> DataFrame:
    """Recorded demand per warehouse and SKU replayed against its latest stock reading, per lead time.

    Sales are added up per pair and day before they are gathered, so a pair's row
    grows with the calendar and not with its number of sales.
    """
    lines = sales.select("sale_id", "warehouse_id", "sku_id", "date", "units_sold").dropna().filter("units_sold >= 0")
    first, last = lines.agg(F.min("date"), F.max("date")).first()
    days = (last - first).days + 1 if first else 0
    daily = lines.groupBy("warehouse_id", "sku_id", F.datediff("date", F.lit(first).cast("date")).alias("day")).agg(
        F.sum("units_sold").alias("units"))
    demand = daily.groupBy("warehouse_id", "sku_id").agg(
        F.collect_list("day").alias("days"), F.collect_list("units").alias("units"))
    latest = (aug.select("warehouse_id", "sku_id", "event_timestamp", "feed_row", "stock_available", "reorder_point",
                         "safety_stock")
              .dropna(subset=["warehouse_id", "sku_id", "event_timestamp", "stock_available", "reorder_point"])
              .groupBy("warehouse_id", "sku_id")
              .agg(F.max(F.struct("event_timestamp", "feed_row", "stock_available", "reorder_point",
                                  "safety_stock")).alias("l"))
              .select("warehouse_id", "sku_id", "l.stock_available", "l.reorder_point", "l.safety_stock")
              .filter("stock_available >= 0 AND reorder_point >= 0 AND safety_stock >= 0"))

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), REPLAY_PAIRS):
                pairs = batch.iloc[start:start + REPLAY_PAIRS]
                wanted = np.zeros((len(pairs), days), dtype=np.int64)
                for row, (at, units) in enumerate(zip(pairs["days"], pairs["units"])):
                    wanted[row, at] = units
                levels = [pairs[c].to_numpy(np.int64) for c in ("stock_available", "reorder_point", "safety_stock")]
                for lead in lead_days:
                    yield pd.DataFrame({"warehouse_id": pairs["warehouse_id"].to_numpy(),
                                        "sku_id": pairs["sku_id"].to_numpy(), "lead_days": lead,
                                        **replay_days(wanted, *levels, lead)})

    return demand.join(latest, ["warehouse_id", "sku_id"]).mapInPandas(
        replay, "warehouse_id string, sku_id string, lead_days int, demanded bigint, served bigint, "
                "short_days bigint, orders bigint, final_stock bigint")


#: Months of history before the first reported forecast, and the months that a forecast averages.
WARM_UP_MONTHS = 12
AVERAGED_MONTHS = 6
#: Share of earlier misses that the buffer covers.
COVERED = 0.92


def monthly_forecasts(sales: DataFrame) -> DataFrame:
    """Units per SKU and month forecast from the months before, with an upper bound learned from past misses.

    A forecast is the mean of the SKU's latest months. Its buffer is the miss that
    covers most SKUs, relative to the root of the forecast, averaged over the
    months already forecast; so month after month the buffer follows the errors.
    """
    month_no = F.year("date") * 12 + F.month("date")
    monthly = stage(sales.filter("date IS NOT NULL AND sku_id IS NOT NULL AND units_sold >= 0")
                    .groupBy("sku_id", month_no.alias("m")).agg(F.sum("units_sold").alias("units")), "monthly-units")
    first, last = monthly.agg(F.min("m"), F.max("m")).first()
    schema = "sku_id string, month date, forecast_units double, upper_units double"
    if first is None:
        return sales.sparkSession.createDataFrame([], schema)
    grid = monthly.groupBy("sku_id").agg(F.min("m").alias("since")).select(
        "sku_id", F.explode(F.sequence("since", F.lit(last))).alias("m"))
    before = Window.partitionBy("sku_id").orderBy("m").rowsBetween(-AVERAGED_MONTHS, -1)
    forecasts = (grid.join(monthly, ["sku_id", "m"], "left").fillna(0, ["units"])
                 .withColumn("forecast", F.avg("units").over(before)).filter("forecast IS NOT NULL"))
    scale = F.sqrt(F.col("forecast") + 1)
    misses = forecasts.groupBy("m").agg(
        F.percentile_approx((F.col("units") - F.col("forecast")) / scale, COVERED, 1000).alias("miss"))
    # One row per calendar month.
    buffers = misses.select((F.col("m")).alias("m"), F.greatest(F.avg("miss").over(
        Window.orderBy("m").rowsBetween(-WARM_UP_MONTHS, -1)), F.lit(0.0)).alias("buffer"))
    return forecasts.filter(F.col("m") >= first + WARM_UP_MONTHS).join(buffers, "m").select(
        "sku_id", F.make_date(F.floor((F.col("m") - 1) / 12).cast("int"), ((F.col("m") - 1) % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        F.col("forecast").alias("forecast_units"),
        (F.col("forecast") + F.coalesce("buffer", F.lit(0.0)) * scale).alias("upper_units"))
