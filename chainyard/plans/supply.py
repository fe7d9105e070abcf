"""From needs to orders and transfers, and what moves demand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard.functions.geo import EARTH_RADIUS_KM
from chainyard.operators.dedup import keep_first
from chainyard.plans.cleaning import BLANKS
from chainyard.plans.extracts import extract_demand, extract_products

LEAST_READINGS = 30


def sourcing_plan(needs: DataFrame, aug: DataFrame, at_risk: DataFrame) -> DataFrame:
    """Give every order line of ``needs`` to the cheapest vendor of its SKU that is not in ``at_risk``.

    If all of them are at risk, the cheapest takes the line; ties go to the
    smallest vendor id. A vendor's cost is its mean over the feed's rows. Lines
    without a vendor stay, with NULLs.
    """
    costs = (aug.where("vendor_id IS NOT NULL AND manufacturing_costs >= 0")
             .groupBy("sku_id", "vendor_id").agg(F.avg("manufacturing_costs").alias("unit_cost")))
    risky = at_risk.select("vendor_id").distinct().withColumn("at_risk", F.lit(True))
    best = (costs.join(risky, "vendor_id", "left").groupBy("sku_id")
            .agg(F.min(F.struct(F.coalesce("at_risk", F.lit(False)).alias("at_risk"), "unit_cost", "vendor_id")).alias("best")))
    lines = needs.where("order_qty > 0").select("warehouse_id", "sku_id", F.col("order_qty").cast("double").alias("order_qty"))
    return lines.join(best, "sku_id", "left").select(
        "warehouse_id", "sku_id", "order_qty", "best.vendor_id", "best.unit_cost", "best.at_risk",
        (F.col("order_qty") * F.col("best.unit_cost")).alias("order_cost"))


def nearest_transfers(spare: np.ndarray, short: np.ndarray, km: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Move all that can be moved between the closest two places that can still give and get: from, to, units.

    Places of equal distance go by their order.
    """
    spare, short = spare.copy(), short.copy()
    for at in np.argsort(km, axis=None, kind="stable"):
        giver, taker = divmod(int(at), len(short))
        units = int(min(spare[giver], short[taker]))
        if units > 0:
            spare[giver] -= units
            short[taker] -= units
            yield giver, taker, units


def stock_transfer_plan(aug: DataFrame, depots: DataFrame) -> DataFrame:
    """Transfers of spare stock to warehouses below their reorder point: per SKU, from, to, units and distance.

    Each pair's latest reading counts. A warehouse can spare what it holds above
    reorder point and safety stock together. Per SKU no more rows meet than there
    are depots.
    """
    known = aug.where("warehouse_id IS NOT NULL AND sku_id IS NOT NULL AND event_timestamp IS NOT NULL"
                      " AND stock_available IS NOT NULL AND reorder_point IS NOT NULL")
    latest = known.groupBy("warehouse_id", "sku_id").agg(F.max(F.struct(
        "event_timestamp", "feed_row", "stock_available", "reorder_point", "safety_stock")).alias("r")).select("warehouse_id", "sku_id", "r.*")
    places = (latest.where("stock_available >= 0 AND reorder_point >= 0 AND safety_stock >= 0")
              .join(depots.select("warehouse_id", "latitude", "longitude"), "warehouse_id")
              .withColumns({"short": F.col("reorder_point") - F.col("stock_available"),
                            "spare": F.col("stock_available") - F.col("reorder_point") - F.col("safety_stock")})
              .where("short > 0 OR spare > 0").select("sku_id", "warehouse_id", "latitude", "longitude", "short", "spare"))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("warehouse_id", key=lambda ids: ids.str.encode("utf-8"), ignore_index=True)
        givers, takers = (rows[rows[c] > 0].reset_index(drop=True) for c in ("spare", "short"))
        lat, other = np.radians(givers["latitude"].to_numpy())[:, None], np.radians(takers["latitude"].to_numpy())
        turn = np.radians(takers["longitude"].to_numpy()) - np.radians(givers["longitude"].to_numpy())[:, None]
        half = np.sin((other - lat) / 2) ** 2 + np.cos(lat) * np.cos(other) * np.sin(turn / 2) ** 2
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))
        return pd.DataFrame(
            [(rows["sku_id"].iloc[0], givers["warehouse_id"][a], takers["warehouse_id"][b], units, km[a, b])
             for a, b, units in nearest_transfers(givers["spare"].to_numpy(), takers["short"].to_numpy(), km)],
            columns=["sku_id", "from_warehouse", "to_warehouse", "units", "distance_km"])

    return places.groupBy("sku_id").applyInPandas(
        plan, "sku_id string, from_warehouse string, to_warehouse string, units bigint, distance_km double")


SIGNALS = ("discount_percent", "price_ratio", "web_traffic")


def demand_drivers(aug: DataFrame, least_readings: int = LEAST_READINGS) -> DataFrame:
    """How daily units move with discount, price against the competitor's, and web traffic, per product type.

    Ordinary least squares over all readings of a type: one row per type and
    signal with its effect and classical standard error, NULL for types with fewer
    than ``least_readings`` readings or without a unique fit. Spark gathers counts
    and covariances; each type's three equations are solved from those.
    """
    readings = keep_first(extract_demand(aug), ["date", "sku_id"]).where(
        "date IS NOT NULL AND sku_id IS NOT NULL AND price >= 0 AND units_sold >= 0 AND competitor_price > 0 AND web_traffic >= 0"
        " AND coalesce(discount_percent, 0) BETWEEN 0 AND 100")
    kind = F.lower(F.btrim("product_type", F.lit(BLANKS)))
    types = keep_first(extract_products(aug), ["sku_id"]).select("sku_id", F.when(kind != "", kind).alias("product_type"))
    rows = readings.join(types, "sku_id", "left").select(
        "product_type", F.coalesce("discount_percent", F.lit(0.0)).alias("discount_percent"),
        (F.col("price") / F.col("competitor_price")).alias("price_ratio"),
        F.col("web_traffic").cast("double").alias("web_traffic"), F.col("units_sold").cast("double").alias("units_sold"))
    names = (*SIGNALS, "units_sold")
    shared = [F.covar_pop(a, b).alias(f"{a}:{b}") for i, a in enumerate(names) for b in names[i:]]
    moments = rows.groupBy("product_type").agg(F.count(F.lit(1)).alias("readings"), *shared)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                n, s = row["readings"], np.array([[row.get(f"{a}:{b}", row.get(f"{b}:{a}")) for b in names] for a in names])
                effect = error = [None] * 3
                scale = np.sqrt(np.diag(s)[:3])
                if n >= least_readings and (scale > 0).all():
                    alike = s[:3, :3] / np.outer(scale, scale)
                    if np.linalg.eigvalsh(alike)[0] > 1e-10:
                        inverse = np.linalg.inv(alike) / np.outer(scale, scale)
                        effect = inverse @ s[:3, 3]
                        error = np.sqrt(max(s[3, 3] - effect @ s[:3, 3], 0) / (n - 4) * np.diag(inverse))
                out += [(row["product_type"], name, n, a, b) for name, a, b in zip(SIGNALS, effect, error)]
            yield pd.DataFrame(out, columns=["product_type", "signal", "readings", "effect", "std_error"])

    return moments.mapInPandas(solve, "product_type string, signal string, readings bigint, effect double, std_error double")
