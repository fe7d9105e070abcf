"""Entity extracts of the two feeds, and the logistics and vendor/PO extracts.

Every extract returns its rows plus hidden order columns: ``_ord`` (and
``_sub`` for purchase orders) give the feed position that a later load uses
to tell the first row of a key. ``without_order`` removes them for display.

The distinct extracts are one hash aggregate each (map-side combined, so a
hot SKU or vendor is reduced inside every map task before the shuffle); the
purchase-order extract is one left join of the PO feed with the reduced
right side; the others are projections.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainyard.functions.calendar import days_between
from chainyard.operators.columns import (
    assign_columns,
    backfill_column,
    conform_columns,
    drop_nulls,
    fill_nulls,
    project,
    project_existing,
)
from chainyard.operators.dedup import distinct_rows, keep_first, keep_last, split_first
from chainyard.operators.joins import left_enrich, split_left_enrich
from chainyard.operators.sort import sort_rows
from chainyard.schema import AUG_TYPES, DEMAND, INVENTORY, PO_FEED_COLUMNS, SHIPMENT_COLUMNS
from chainyard.sources.feeds import FIRST, ORDER, SUB_ORDER

PRODUCT_COLUMNS = ("sku_id", "product_type")
WAREHOUSE_COLUMNS = ("warehouse_id", "location")
VENDOR_COLUMNS = ("vendor_id", "supplier_name", "defect_rate", "lead_time_days")
PO_TRIPLE_COLUMNS = ("po_id", "inspection_results", "manufacturing_costs")
INVENTORY_COLUMNS = ("warehouse_id", "sku_id", "stock_available", "on_hand_qty", "in_transit_qty",
                     "reorder_point", "safety_stock")
DEMAND_COLUMNS = ("date", "sku_id", "price", "discount_percent", "competitor_price", "web_traffic",
                  "units_sold")
LOGISTICS_COLUMNS = SHIPMENT_COLUMNS + ("shipping_carrier_original", "shipping_cost_original", "location")

# Output of the vendor/PO extract, in order, with types.
VENDOR_PO_COLUMNS = (
    ("vendor_id", "string"), ("supplier_name", "string"), ("po_id", "string"), ("po_date", "date"),
    ("po_qty", "double"), ("promised_delivery_date", "date"), ("actual_receipt_qty", "double"),
    ("inspection_results", "string"), ("defect_rate", "double"), ("manufacturing_lead_time", "bigint"),
    ("lead_time_days", "bigint"), ("manufacturing_costs", "double"), ("production_volumes", "bigint"),
    ("supplier_name_original", "string"), ("inspection_results_original", "string"),
    ("defect_rates_original", "double"),
)
# Vendor attributes the vendor/PO extract takes from the last feed row of a PO.
VENDOR_PO_FEED_ATTRIBUTES = (
    "supplier_name", "actual_receipt_qty", "inspection_results", "defect_rate", "production_volumes",
    "manufacturing_lead_time", "manufacturing_costs", "lead_time_days", "supplier_name_original",
    "inspection_results_original", "defect_rates_original",
)

DEFAULT_QUALITY_SCORE = 4.5

AUDIT_COLUMNS = ("created_at", "updated_at")
#: Tells orders from results where both are stored in one table.
SIDE = "_side"


def _with_zero_sub(df: DataFrame) -> DataFrame:
    return df.withColumn(SUB_ORDER, F.lit(0).cast("bigint"))


def extract_products(aug: DataFrame) -> DataFrame:
    """Distinct (sku_id, product_type) pairs; case and white space count."""
    return _with_zero_sub(distinct_rows(aug, PRODUCT_COLUMNS))


def extract_warehouses(aug: DataFrame) -> DataFrame:
    """Distinct (warehouse_id, location) pairs, NULLs kept."""
    return _with_zero_sub(distinct_rows(aug, WAREHOUSE_COLUMNS))


def extract_vendors(aug: DataFrame, quality_score: float = DEFAULT_QUALITY_SCORE) -> DataFrame:
    """Distinct vendor attribute tuples, each with the placeholder quality score."""
    rows = assign_columns(distinct_rows(aug, VENDOR_COLUMNS), {"quality_score": float(quality_score)})
    return _with_zero_sub(project(rows, (*VENDOR_COLUMNS, "quality_score", ORDER)))


@dataclass(frozen=True)
class PurchaseOrders:
    """The purchase-order extract before its rows are paired: orders, and each distinct result of an id.

    Orders without an id pair with every result seen without one, so the pairs
    grow with the square of such rows. A load keeps the first pair of each id and
    counts the others, and for both the two sides are enough.
    """

    orders: DataFrame
    results: DataFrame

    @classmethod
    def of(cls, aug: DataFrame, pos: DataFrame) -> PurchaseOrders:
        seen = F.coalesce(F.min("feed_row"), F.lit(-1).cast("bigint"))
        return cls(pos.select(*[c for c, _ in PO_FEED_COLUMNS if c != "feed_row"], F.col("feed_row").alias(ORDER)),
                   aug.groupBy(*PO_TRIPLE_COLUMNS).agg(seen.alias(SUB_ORDER)))

    def _rows(self, joined: DataFrame, *more: Column) -> DataFrame:
        return joined.select(
            "po_id", "sku_id", "vendor_id", "po_date", "po_qty", "promised_delivery_date",
            "inspection_results", "manufacturing_costs",
            F.col("po_qty").alias("actual_receipt_qty"),
            ORDER, F.coalesce(F.col(SUB_ORDER), F.lit(-1).cast("bigint")).alias(SUB_ORDER), *more,
            *[c for c in AUDIT_COLUMNS if c in self.orders.columns],
        )

    def pairs(self, mark: bool = False) -> DataFrame:
        """Every row of the extract. With ``mark``, ``_first`` tells the first of each po_id, without a sort or shuffle of the pairs."""
        if not mark:
            return self._rows(split_left_enrich(self.orders, self.results, "po_id"))
        orders = split_first(self.orders, ["po_id"], [ORDER]).withColumnRenamed(FIRST, "_first_po")
        results = split_first(self.results, ["po_id"], [SUB_ORDER]).withColumnRenamed(FIRST, "_first_triple")
        first = F.col("_first_po") & F.coalesce("_first_triple", F.lit(True))
        return self._rows(split_left_enrich(orders, results, "po_id"), first.alias(FIRST))

    def first(self) -> DataFrame:
        """The first row of each po_id: its first order with its first result."""
        pairs = left_enrich(keep_first(self.orders, ["po_id"], [ORDER]), keep_first(self.results, ["po_id"], [SUB_ORDER]), ["po_id"])
        return self._rows(pairs, F.lit(True).alias(FIRST))

    def later_rows(self) -> int:
        """How many rows follow the first of their po_id."""
        sides = self.orders.select("po_id", F.lit(1).alias("l"), F.lit(0).alias("r")).unionAll(
            self.results.select("po_id", F.lit(0).alias("l"), F.lit(1).alias("r")))
        per_id = sides.groupBy("po_id").agg(F.sum("l").alias("l"), F.sum("r").alias("r")).where("l > 0")
        return per_id.agg(F.sum(F.col("l") * F.greatest("r", F.lit(1)) - 1)).first()[0] or 0

    def beginning(self, rows: int) -> DataFrame:
        """Marked rows, among them the extract's first ``rows`` later ones; an order brings at most one row more than that."""
        rank = F.row_number().over(Window.partitionBy("po_id").orderBy(SUB_ORDER))
        results = self.results.withColumn("_rank", rank).where(F.col("_rank") <= rows + 1).drop("_rank")
        return PurchaseOrders(self.orders, results).pairs(mark=True)

    def stored(self) -> DataFrame:
        """Both sides as one table, which ``read`` takes apart."""
        return self.orders.withColumn(SIDE, F.lit("order")).unionByName(
            self.results.withColumn(SIDE, F.lit("result")), allowMissingColumns=True)

    @classmethod
    def read(cls, stored: DataFrame) -> PurchaseOrders:
        names = [c for c, _ in PO_FEED_COLUMNS if c != "feed_row"]
        return cls(stored.where(F.col(SIDE) == "order").select(*names, ORDER, *AUDIT_COLUMNS),
                   stored.where(F.col(SIDE) == "result").select(*PO_TRIPLE_COLUMNS, SUB_ORDER))


def extract_purchase_orders(aug: DataFrame, pos: DataFrame, mark: bool = False) -> DataFrame:
    """Every PO feed row, paired with each distinct (inspection result, cost) of its PO.

    NULL po_id matches NULL. An unmatched row appears once with NULLs; a row
    with k triples appears k times. ``actual_receipt_qty`` assumes full
    receipt. Order: PO feed row, then the triple's first feed row. With ``mark``,
    ``_first`` tells the first row of each po_id.
    """
    return PurchaseOrders.of(aug, pos).pairs(mark)


def extract_inventory(aug: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Distinct inventory readings per warehouse and SKU; nothing summed or picked."""
    return _with_zero_sub(distinct_rows(aug, INVENTORY_COLUMNS, near=near))


def extract_shipments(aug: DataFrame) -> DataFrame:
    """Shipment event rows naming an order; a NULL status becomes 'pending'. No distinct."""
    rows = fill_nulls(drop_nulls(aug, ["order_id"]), {"status": "pending"})
    return _with_zero_sub(project(rows, (*SHIPMENT_COLUMNS, "feed_row")).withColumnRenamed("feed_row", ORDER))


def extract_demand(aug: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Distinct daily demand readings per SKU; units are not summed."""
    return _with_zero_sub(distinct_rows(aug, DEMAND_COLUMNS, near=near))


EXTRACTS = {
    "products": lambda aug, pos: extract_products(aug),
    "warehouses": lambda aug, pos: extract_warehouses(aug),
    "vendors": lambda aug, pos: extract_vendors(aug),
    "purchase_orders": lambda aug, pos: extract_purchase_orders(aug, pos, mark=True),
    "inventory": lambda aug, pos: extract_inventory(aug),
    "shipments": lambda aug, pos: extract_shipments(aug),
    "demand": lambda aug, pos: extract_demand(aug),
}


#: What a load needs of each extract: its rows, or for purchase orders the sides that make them.
#: A load looks for the first reading of each key, so readings of one key come together.
LOADS = EXTRACTS | {
    "purchase_orders": PurchaseOrders.of,
    "inventory": lambda aug, pos: extract_inventory(aug, near=INVENTORY.key),
    "demand": lambda aug, pos: extract_demand(aug, near=DEMAND.key),
}


def rows_to_load(extract: DataFrame | PurchaseOrders) -> DataFrame:
    """The extract's rows; of purchase orders only the first of each id, which are all that a load can keep."""
    return extract.first() if isinstance(extract, PurchaseOrders) else extract


def rows_passed_over(extract: DataFrame | PurchaseOrders) -> int:
    """Rows of the extract that ``rows_to_load`` leaves out; each repeats a key."""
    return extract.later_rows() if isinstance(extract, PurchaseOrders) else 0


def build_extracts(aug: DataFrame, pos: DataFrame) -> dict[str, DataFrame]:
    """All seven extracts, keyed by extract name, with order columns."""
    return {name: make(aug, pos) for name, make in EXTRACTS.items()}


def build_loads(aug: DataFrame, pos: DataFrame) -> dict[str, DataFrame | PurchaseOrders]:
    """All seven extracts as loads and their checks take them."""
    return {name: make(aug, pos) for name, make in LOADS.items()}


def logistics_extract(aug: DataFrame) -> DataFrame:
    """Every feed row as a logistics record: 14 shipment columns, original carrier and cost, location."""
    return project(aug, (*LOGISTICS_COLUMNS, "feed_row")).withColumnRenamed("feed_row", ORDER)


def last_row_per_po(aug: DataFrame) -> DataFrame:
    """The last feed row of each po_id (NULL is one value)."""
    return keep_last(aug, ["po_id"], ["feed_row"])


def vendor_po_extract(aug: DataFrame, pos: DataFrame) -> DataFrame:
    """Each PO feed row with vendor attributes from the last feed row of its PO.

    The PO feed gives vendor_id, po_id, po_date, po_qty and promised date;
    the last augmented row of the PO gives the rest. A missing lead time is
    backfilled from promised date minus PO date. Feed columns that are absent
    come out as typed NULLs, so the output always has the same 16 columns.
    """
    attrs = project_existing(aug, ("feed_row", "po_id") + VENDOR_PO_FEED_ATTRIBUTES)
    last = keep_last(attrs, ["po_id"], ["feed_row"]).drop("feed_row")
    base = project_existing(pos, ("feed_row", "po_id", "sku_id", "vendor_id", "po_date", "po_qty",
                                  "promised_delivery_date"))
    joined = left_enrich(base, last, ["po_id"])
    joined = backfill_column(joined, "lead_time_days", days_between("po_date", "promised_delivery_date"))
    if "feed_row" not in joined.columns:
        return conform_columns(joined, VENDOR_PO_COLUMNS)
    out = conform_columns(joined, VENDOR_PO_COLUMNS + (("feed_row", "bigint"),))
    return out.withColumnRenamed("feed_row", ORDER)


def product_dimension(aug: DataFrame) -> DataFrame:
    """Distinct products sorted by sku_id then product_type, code-point order, NULLs last."""
    return sort_rows(distinct_rows(aug, PRODUCT_COLUMNS).drop(ORDER), PRODUCT_COLUMNS)


def warehouse_dimension(aug: DataFrame) -> DataFrame:
    """Distinct warehouses with key and location present, sorted by both."""
    present = project(drop_nulls(aug, WAREHOUSE_COLUMNS), WAREHOUSE_COLUMNS)
    return sort_rows(present.distinct(), WAREHOUSE_COLUMNS)


def typed(aug: DataFrame) -> DataFrame:
    """Cast feed columns that exist to their declared types (no-op on typed Parquet)."""
    return aug.select(*[F.col(c).cast(AUG_TYPES[c]).alias(c) if c in AUG_TYPES else F.col(c)
                        for c in aug.columns])
