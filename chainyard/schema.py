"""Feed schemas and the seven warehouse table specifications.

A ``TableSpec`` describes a stored table as data: its columns in table order,
primary key, required columns, foreign keys, value rules, defaults for absent
columns and the columns that are coerced to dates on load. The loaders, the
rule checks and the cascade all read these specs; nothing else hard-codes a
table's rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns of the augmented feed, with Spark type names, as the jobs use them.
AUG_FEED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("feed_row", "bigint"),
    ("sku_id", "string"),
    ("product_type", "string"),
    ("warehouse_id", "string"),
    ("location", "string"),
    ("vendor_id", "string"),
    ("supplier_name", "string"),
    ("defect_rate", "double"),
    ("lead_time_days", "bigint"),
    ("po_id", "string"),
    ("po_date", "date"),
    ("promised_delivery_date", "date"),
    ("inspection_results", "string"),
    ("manufacturing_costs", "double"),
    ("stock_available", "bigint"),
    ("on_hand_qty", "bigint"),
    ("in_transit_qty", "bigint"),
    ("reorder_point", "bigint"),
    ("safety_stock", "bigint"),
    ("shipment_id", "string"),
    ("order_id", "string"),
    ("origin_lat", "double"),
    ("origin_lng", "double"),
    ("destination_lat", "double"),
    ("destination_lng", "double"),
    ("status", "string"),
    ("event_timestamp", "timestamp_ntz"),
    ("estimated_delivery_date", "date"),
    ("actual_delivery_date", "date"),
    ("delay_hours", "double"),
    ("shipping_carrier", "string"),
    ("shipping_time_days", "bigint"),
    ("shipping_cost", "double"),
    ("date", "date"),
    ("price", "double"),
    ("discount_percent", "double"),
    ("competitor_price", "double"),
    ("web_traffic", "bigint"),
    ("units_sold", "bigint"),
    ("shipping_carrier_original", "string"),
    ("shipping_cost_original", "double"),
    ("actual_receipt_qty", "double"),
    ("production_volumes", "bigint"),
    ("manufacturing_lead_time", "bigint"),
    ("supplier_name_original", "string"),
    ("inspection_results_original", "string"),
    ("defect_rates_original", "double"),
)

# Columns of the purchase-order feed.
PO_FEED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("feed_row", "bigint"),
    ("po_id", "string"),
    ("sku_id", "string"),
    ("vendor_id", "string"),
    ("po_date", "date"),
    ("po_qty", "double"),
    ("promised_delivery_date", "date"),
)

AUG_TYPES = dict(AUG_FEED_COLUMNS)
PO_TYPES = dict(PO_FEED_COLUMNS)

# The 14 shipment columns, in table order.
SHIPMENT_COLUMNS = (
    "shipment_id", "order_id", "origin_lat", "origin_lng", "destination_lat",
    "destination_lng", "status", "event_timestamp", "estimated_delivery_date",
    "actual_delivery_date", "delay_hours", "shipping_carrier", "shipping_time_days",
    "shipping_cost",
)

AUDIT_COLUMNS = (("created_at", "timestamp"), ("updated_at", "timestamp"))


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str

    @property
    def rule(self) -> str:
        return f"foreign_key:{self.column}"


@dataclass(frozen=True)
class Check:
    """A value rule; ``sql`` is a boolean Spark SQL expression where NULL passes."""

    column: str
    sql: str

    @property
    def rule(self) -> str:
        return f"check:{self.column}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()
    defaults: dict = field(default_factory=dict)
    date_columns: tuple[str, ...] = ()
    # A foreign key whose orphans are dropped and counted instead of rejected.
    orphan_filter: ForeignKey | None = None
    # Whether a row that breaks a rule fails the load; if not, such rows are set aside.
    strict: bool = True

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.columns)

    @property
    def all_columns(self) -> tuple[tuple[str, str], ...]:
        return self.columns + AUDIT_COLUMNS

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.all_columns)


PRODUCT = TableSpec(
    name="product",
    columns=(("sku_id", "string"), ("product_type", "string")),
    key=("sku_id",),
    not_null=("product_type",),
)

WAREHOUSE = TableSpec(
    name="warehouse",
    columns=(("warehouse_id", "string"), ("location", "string")),
    key=("warehouse_id",),
    not_null=("location",),
)

VENDOR = TableSpec(
    name="vendor",
    columns=(
        ("vendor_id", "string"), ("supplier_name", "string"), ("defect_rate", "double"),
        ("lead_time_days", "bigint"), ("quality_score", "double"),
    ),
    key=("vendor_id",),
    not_null=("supplier_name",),
    checks=(
        Check("defect_rate", "defect_rate BETWEEN 0 AND 1"),
        Check("lead_time_days", "lead_time_days >= 0"),
        Check("quality_score", "quality_score BETWEEN 0 AND 5"),
    ),
)

PURCHASE_ORDER = TableSpec(
    name="purchase_order",
    columns=(
        ("po_id", "string"), ("sku_id", "string"), ("vendor_id", "string"), ("po_date", "date"),
        ("po_qty", "double"), ("promised_delivery_date", "date"), ("actual_receipt_qty", "double"),
        ("inspection_results", "string"), ("manufacturing_costs", "double"),
    ),
    key=("po_id",),
    not_null=("sku_id", "vendor_id", "po_date", "po_qty", "promised_delivery_date"),
    foreign_keys=(
        ForeignKey("sku_id", "product", "sku_id"),
        ForeignKey("vendor_id", "vendor", "vendor_id"),
    ),
    checks=(
        Check("po_qty", "po_qty > 0"),
        Check("actual_receipt_qty", "actual_receipt_qty >= 0"),
        Check("inspection_results", "inspection_results IN ('pass', 'fail', 'pending')"),
        Check("manufacturing_costs", "manufacturing_costs >= 0"),
        Check("promised_delivery_date", "promised_delivery_date >= po_date"),
    ),
    date_columns=("po_date", "promised_delivery_date"),
    strict=False,
)

INVENTORY_COUNTS = ("stock_available", "on_hand_qty", "in_transit_qty", "reorder_point", "safety_stock")

INVENTORY = TableSpec(
    name="inventory",
    columns=(("warehouse_id", "string"), ("sku_id", "string"))
    + tuple((c, "bigint") for c in INVENTORY_COUNTS),
    key=("warehouse_id", "sku_id"),
    not_null=("warehouse_id", "sku_id") + INVENTORY_COUNTS,
    foreign_keys=(
        ForeignKey("warehouse_id", "warehouse", "warehouse_id"),
        ForeignKey("sku_id", "product", "sku_id"),
    ),
    checks=tuple(Check(c, f"{c} >= 0") for c in INVENTORY_COUNTS),
    defaults={c: 0 for c in INVENTORY_COUNTS},
)

SHIPMENT = TableSpec(
    name="shipment",
    columns=(
        ("shipment_id", "string"), ("order_id", "string"), ("origin_lat", "double"),
        ("origin_lng", "double"), ("destination_lat", "double"), ("destination_lng", "double"),
        ("status", "string"), ("event_timestamp", "date"), ("estimated_delivery_date", "date"),
        ("actual_delivery_date", "date"), ("delay_hours", "double"), ("shipping_carrier", "string"),
        ("shipping_time_days", "bigint"), ("shipping_cost", "double"),
    ),
    key=("shipment_id",),
    not_null=("order_id", "status", "event_timestamp", "shipping_carrier"),
    foreign_keys=(ForeignKey("order_id", "purchase_order", "po_id"),),
    checks=(
        Check("origin_lat", "origin_lat BETWEEN -90 AND 90"),
        Check("origin_lng", "origin_lng BETWEEN -180 AND 180"),
        Check("destination_lat", "destination_lat BETWEEN -90 AND 90"),
        Check("destination_lng", "destination_lng BETWEEN -180 AND 180"),
        Check("status", "status IN ('pending', 'in_transit', 'delivered', 'delayed', 'cancelled')"),
        Check("actual_delivery_date", "actual_delivery_date >= event_timestamp"),
        Check("delay_hours", "delay_hours >= 0"),
        Check("shipping_time_days", "shipping_time_days >= 0"),
        Check("shipping_cost", "shipping_cost >= 0"),
    ),
    defaults={"delay_hours": 0.0},
    date_columns=("event_timestamp", "estimated_delivery_date", "actual_delivery_date"),
    orphan_filter=ForeignKey("order_id", "purchase_order", "po_id"),
)

DEMAND = TableSpec(
    name="demand",
    columns=(
        ("date", "date"), ("sku_id", "string"), ("price", "double"), ("discount_percent", "double"),
        ("competitor_price", "double"), ("web_traffic", "bigint"), ("units_sold", "bigint"),
    ),
    key=("date", "sku_id"),
    not_null=("date", "sku_id"),
    foreign_keys=(ForeignKey("sku_id", "product", "sku_id"),),
    checks=(
        Check("price", "price >= 0"),
        Check("discount_percent", "discount_percent BETWEEN 0 AND 100"),
        Check("competitor_price", "competitor_price >= 0"),
        Check("web_traffic", "web_traffic >= 0"),
        Check("units_sold", "units_sold >= 0"),
    ),
    date_columns=("date",),
)

# Load order: every parent precedes its children.
TABLES: tuple[TableSpec, ...] = (PRODUCT, WAREHOUSE, VENDOR, PURCHASE_ORDER, INVENTORY, SHIPMENT, DEMAND)
TABLE_BY_NAME = {t.name: t for t in TABLES}

# Extract name -> table it loads.
EXTRACT_TABLE = {
    "products": "product",
    "warehouses": "warehouse",
    "vendors": "vendor",
    "purchase_orders": "purchase_order",
    "inventory": "inventory",
    "shipments": "shipment",
    "demand": "demand",
}
TABLE_EXTRACT = {t: e for e, t in EXTRACT_TABLE.items()}


def children_of(table: str) -> list[TableSpec]:
    """Tables with a foreign key to ``table``."""
    return [t for t in TABLES if any(fk.parent == table for fk in t.foreign_keys)]


def descendants_of(table: str) -> list[str]:
    """Every table that depends on ``table``, transitively, in load order."""
    found: set[str] = set()
    frontier = [table]
    while frontier:
        parent = frontier.pop()
        for child in children_of(parent):
            if child.name not in found:
                found.add(child.name)
                frontier.append(child.name)
    return [t.name for t in TABLES if t.name in found]
