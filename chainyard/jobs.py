"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``aug_feed``, ``po_feed``, ``product_list`` and
``warehouse_list`` as Parquet. Jobs that write extracts or warehouse tables keep
them under fixed names (see ``chainyard.session.output_dir``), where the next run
replaces them, and return a DataFrame describing the result; what a DataFrame
reads stays as it is. Streams write to a fresh folder. Only small values (counts, bounds, the
latest date) are read on the Spark driver; rows stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.operators.dedup import distinct_rows
from chainyard.plans import extracts as ex
from chainyard.session import output_dir, work_dir
from chainyard.sources.extract_store import without_order
from chainyard.sources.feeds import ORDER, column_check, read_aug_feed, read_po_feed, table_path
from chainyard.sources.store import TableStore


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_aug_feed(spark, data_dir), read_po_feed(spark, data_dir)


# ---------------------------------------------------------------- extracts


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_order(ex.extract_products(read_aug_feed(spark, data_dir)))


def extract_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_order(ex.extract_warehouses(read_aug_feed(spark, data_dir)))


def extract_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_order(ex.extract_vendors(read_aug_feed(spark, data_dir)))


def extract_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_order(ex.extract_purchase_orders(*_feeds(spark, data_dir)))


def extract_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_order(ex.extract_inventory(read_aug_feed(spark, data_dir)))


def extract_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_order(ex.extract_shipments(read_aug_feed(spark, data_dir)))


def extract_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_order(ex.extract_demand(read_aug_feed(spark, data_dir)))


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace the output table ``name`` and return the rows it holds."""
    outputs = TableStore(spark, output_dir(spark, "tables"))
    outputs.replace({name: df})
    return outputs.read(name)


def logistics_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every feed row as a logistics record; return the written folder."""
    written = _publish(spark, ex.logistics_extract(read_aug_feed(spark, data_dir)), "logistics_extract")
    return without_order(written)


def vendor_po_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor/PO extract (one row per PO feed row); return the written folder."""
    written = _publish(spark, ex.vendor_po_extract(*_feeds(spark, data_dir)), "vendor_po_extract")
    return without_order(written)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted product dimension; return it read back in sorted order."""
    written = _publish(spark, ex.product_dimension(read_aug_feed(spark, data_dir)), "product_dimension")
    return written.orderBy(F.col("sku_id").asc_nulls_last(), F.col("product_type").asc_nulls_last())


def warehouse_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted warehouse dimension; return it read back in sorted order."""
    written = _publish(spark, ex.warehouse_dimension(read_aug_feed(spark, data_dir)), "warehouse_dimension")
    return written.orderBy("warehouse_id", "location")


def extract_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the seven written extracts; one row per extract with rows written."""
    from chainyard.plans.warehouse import write_all_extracts

    aug, pos = _feeds(spark, data_dir)
    return write_all_extracts(spark, aug, pos, output_dir(spark, "extracts"))


def last_row_per_po(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last feed row of every PO, with the PO's row count."""
    aug = read_aug_feed(spark, data_dir)
    return aug.groupBy("po_id").agg(F.max("feed_row").alias("feed_row"), F.count(F.lit(1)).alias("rows"))


def po_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promised lead time in whole days for every PO feed row."""
    pos = read_po_feed(spark, data_dir)
    return pos.select("feed_row", "po_id",
                      F.datediff("promised_delivery_date", "po_date").cast("bigint").alias("lead_days"))


def feed_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected feed columns with the type found in the files and a status."""
    from chainyard.sources.feeds import read_table

    found = {name: read_table(spark, data_dir, name) for name in ("aug_feed", "po_feed")}
    return column_check(spark, found)


# ---------------------------------------------------------------- validation


def _extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return ex.build_extracts(*_feeds(spark, data_dir))


def _loads(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | ex.PurchaseOrders]:
    return ex.build_loads(*_feeds(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rows breaking a primary key or pointing to a missing parent."""
    from chainyard.plans import validation

    return validation.key_violations(_loads(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rows with NULL in a required column."""
    from chainyard.plans import validation

    return validation.not_null_violations(_loads(spark, data_dir))


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rows breaking a value rule."""
    from chainyard.plans import validation

    return validation.check_violations(_loads(spark, data_dir))


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaking rows per table and rule, over keys, required columns and value rules."""
    from chainyard.plans import validation

    return validation.validate_extracts(_loads(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run counts of the seven loads."""
    from chainyard.plans import validation

    return validation.load_audit(_loads(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one extract row, per table."""
    from chainyard.plans import validation

    return validation.duplicate_report(_extracts(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values carrying different row contents, with the differing columns."""
    from chainyard.plans import validation

    aug, pos = _feeds(spark, data_dir)
    # A repeated PO row adds no variant. Without it, only shipments can hold a row twice.
    once = distinct_rows(pos, [c for c in pos.columns if c != "feed_row"]).withColumnRenamed(ORDER, "feed_row")
    return validation.key_collisions(ex.build_extracts(aug, once), ex.EXTRACTS.keys() - {"shipments"})


def shipment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept shipments whose order is not a kept purchase order."""
    from chainyard.plans import validation

    return validation.shipment_orphans(_loads(spark, data_dir))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct keys of each extract, for sizing the loads."""
    from chainyard.plans import validation

    return validation.approx_key_cardinality(_extracts(spark, data_dir))


def dropped_duplicates_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows that each load drops as repeats of a key."""
    from chainyard.plans import validation

    return validation.dropped_duplicates(_loads(spark, data_dir))


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed with consistent text, possible values and no repeated rows; return the written feed."""
    from chainyard.plans.cleaning import clean_feed as clean

    return _publish(spark, clean(read_aug_feed(spark, data_dir)), "clean_feed")


# ---------------------------------------------------------------- analytics


def _analytics():
    from chainyard.plans import analytics

    return analytics


def shipment_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment's latest event row, with its row count."""
    return _analytics().shipment_latest_status(read_aug_feed(spark, data_dir))


def shipment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered status list per shipment with first and last event times."""
    return _analytics().shipment_timeline(read_aug_feed(spark, data_dir))


def out_of_order_shipment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows more than a day behind the latest event time already seen."""
    return _analytics().out_of_order_rows(read_aug_feed(spark, data_dir))


def shipment_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance of every row with valid coordinates."""
    return _analytics().shipment_distance_km(read_aug_feed(spark, data_dir))


def vendor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vendor POs, shipments, on-time rate, mean defect rate and cost."""
    return _analytics().vendor_performance(read_aug_feed(spark, data_dir))


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept inventory positions at or below their reorder point."""
    return _analytics().reorder_alerts(read_aug_feed(spark, data_dir))


def vendor_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variation of each vendor's name, defect rate and lead time."""
    return _analytics().vendor_attribute_conflicts(read_aug_feed(spark, data_dir))


def po_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """PO feed rows that the PO extract multiplies."""
    return _analytics().po_fanout(*_feeds(spark, data_dir))


def unmatched_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """POs present in only one of the two feeds."""
    return _analytics().unmatched_purchase_orders(*_feeds(spark, data_dir))


def warehouse_location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed warehouse/location pairs missing from the shipped warehouse list."""
    from chainyard.sources.feeds import read_table

    return _analytics().warehouse_location_mismatch(read_aug_feed(spark, data_dir),
                                                    read_table(spark, data_dir, "warehouse_list"))


def product_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs with varying types, types disagreeing with the shipped list, or unlisted."""
    from chainyard.sources.feeds import read_table

    return _analytics().product_type_conflicts(read_aug_feed(spark, data_dir),
                                               read_table(spark, data_dir, "product_list"))


def demand_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct demand readings with calendar features and promotion flag."""
    return _analytics().demand_calendar_features(read_aug_feed(spark, data_dir))


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per SKU and ISO week from the kept demand readings."""
    return _analytics().weekly_demand(read_aug_feed(spark, data_dir))


def approx_skus_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct SKUs per vendor."""
    return _analytics().approx_skus_per_vendor(read_aug_feed(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay-hour percentiles per carrier."""
    return _analytics().approx_delay_quantiles(read_aug_feed(spark, data_dir))


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SKUs on the most feed rows, with their counts."""
    return _analytics().heavy_skus(read_aug_feed(spark, data_dir))


# ---------------------------------------------------------------- warehouse


def stored_warehouse(spark: SparkSession, database: str = "supply_chain"):
    """The warehouse database that every job refreshes."""
    from chainyard.plans.warehouse import Warehouse

    return Warehouse(spark, database, output_dir(spark, database))


def _load_through(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Fill the parents of ``table`` with their rule-passing rows, then refresh ``table`` by its own rules.

    Only the feeds needed are read.
    """
    from chainyard.schema import TABLE_EXTRACT, TABLES

    needed = [t.name for t in TABLES if t.name in {table} | _ancestors(table)]
    aug = read_aug_feed(spark, data_dir)
    pos = read_po_feed(spark, data_dir) if "purchase_order" in needed else None
    extracts = {TABLE_EXTRACT[t]: ex.LOADS[TABLE_EXTRACT[t]](aug, pos) for t in needed}
    own = extracts.pop(TABLE_EXTRACT[table])
    wh = stored_warehouse(spark)
    wh.create_tables()
    if extracts:
        wh.load_passing(extracts)
    wh.load(table, own)
    return wh.read(table)


def _ancestors(table: str) -> set[str]:
    from chainyard.schema import TABLE_BY_NAME

    found: set[str] = set()
    frontier = [table]
    while frontier:
        for fk in TABLE_BY_NAME[frontier.pop()].foreign_keys:
            if fk.parent not in found:
                found.add(fk.parent)
                frontier.append(fk.parent)
    return found


def load_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh product from its extract; raises LoadRejected on any rule breach."""
    return _load_through(spark, data_dir, "product")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh warehouse from its extract; raises LoadRejected on any rule breach."""
    return _load_through(spark, data_dir, "warehouse")


def load_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh vendor from its extract; raises LoadRejected on any rule breach."""
    return _load_through(spark, data_dir, "vendor")


def load_purchase_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill product and vendor, then refresh purchase_order; rows that break a rule are set aside."""
    return _load_through(spark, data_dir, "purchase_order")


def load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill warehouse and product, then refresh inventory; raises LoadRejected on any breach."""
    return _load_through(spark, data_dir, "inventory")


def load_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the parents, then refresh shipment, orphans dropped; raises LoadRejected on any breach."""
    return _load_through(spark, data_dir, "shipment")


def load_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill product, then refresh demand; raises LoadRejected on any breach."""
    return _load_through(spark, data_dir, "demand")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts, then create missing tables and load all seven, parents first."""
    from chainyard.plans.warehouse import write_all_extracts

    folder = output_dir(spark, "extracts")
    write_all_extracts(spark, *_feeds(spark, data_dir), folder)
    counts, _ = stored_warehouse(spark).build(folder)
    return counts


def recreate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts, drop every table, recreate the seven and load them."""
    from chainyard.plans.warehouse import write_all_extracts

    folder = output_dir(spark, "extracts")
    write_all_extracts(spark, *_feeds(spark, data_dir), folder)
    counts, _ = stored_warehouse(spark).build(folder, recreate=True)
    return counts


def load_shipped_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh build from the two shipped lists only, bad rows set aside; the five other loads are skipped."""
    from chainyard.schema import TABLES
    from chainyard.sources.feeds import read_table, with_stored_order

    wh = stored_warehouse(spark)
    wh.recreate()
    lists = {"product": with_stored_order(read_table(spark, data_dir, "product_list")),
             "warehouse": with_stored_order(read_table(spark, data_dir, "warehouse_list"))}
    for spec in TABLES:
        wh.load(spec.name, lists.get(spec.name), strict=False)
    return wh.row_counts()


def csv_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts as CSV, load a warehouse from them, and account for every row read."""
    from chainyard.plans.warehouse import build_from_csv, write_all_extracts

    folder = output_dir(spark, "csv_extracts")
    write_all_extracts(spark, *_feeds(spark, data_dir), folder, fmt="csv")
    wh = stored_warehouse(spark)
    wh.recreate()
    return build_from_csv(wh, folder)


def load_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """Take the augmented feed in from one large CSV file; return the typed table that replaces the old one."""
    from chainyard.sources.csv import MISSING_VALUES
    from chainyard.sources.feeds import AUG_FEED_SCHEMA
    from chainyard.sources.large_csv import read_large_csv

    return _publish(spark, read_large_csv(spark, path, AUG_FEED_SCHEMA, MISSING_VALUES), "aug_feed")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh extracts and tables with three growing deliveries of the feeds; what each added, removed and changed."""
    from chainyard.plans.refresh import refresh_in_deliveries

    return refresh_in_deliveries(stored_warehouse(spark), *_feeds(spark, data_dir), output_dir(spark, "extracts"))


def load_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the PO feed into a table without a key, for listed SKUs and known vendors only."""
    from chainyard.sources.feeds import read_table

    wh = stored_warehouse(spark, "procurement")
    wh.load_unkeyed("order_book", read_po_feed(spark, data_dir).withColumnRenamed("feed_row", ORDER), [
        ("sku_id", read_table(spark, data_dir, "product_list").select("sku_id")),
        ("vendor_id", read_aug_feed(spark, data_dir).select("vendor_id"))])
    return wh.read("order_book").select("po_id", "sku_id", "vendor_id", "po_date", "po_qty", "promised_delivery_date")


def _passing_warehouse(spark: SparkSession, data_dir: str):
    """The warehouse, refilled with the rule-passing rows of the extracts."""
    wh = stored_warehouse(spark)
    wh.load_passing(_loads(spark, data_dir))
    return wh


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every passing extract row; return the others with their reasons."""
    return stored_warehouse(spark).load_passing(_extracts(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table of a warehouse loaded with the rule-passing rows."""
    wh = _passing_warehouse(spark, data_dir)
    return wh.row_counts()


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows per table, in key order, of a warehouse loaded with the rule-passing rows."""
    wh = _passing_warehouse(spark, data_dir)
    return wh.preview()


def _reload_same_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    from chainyard.plans.warehouse import reload_from_stored

    wh = _passing_warehouse(spark, data_dir)
    return reload_from_stored(wh, table)


def cascade_vendor_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload vendor from its own rows; purchase orders and shipments are emptied."""
    return _reload_same_rows(spark, data_dir, "vendor")


def cascade_product_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload product from its own rows; every table depending on products is emptied."""
    return _reload_same_rows(spark, data_dir, "product")


def cascade_impact(spark: SparkSession, data_dir: str, table: str = "vendor", keys: tuple = ("V0",)) -> DataFrame:
    """Delete chosen keys of a parent table and everything depending on them; rows removed per table."""
    from chainyard.schema import TABLE_BY_NAME

    wh = _passing_warehouse(spark, data_dir)
    key_col = TABLE_BY_NAME[table].key[0]
    chosen = spark.createDataFrame([(k,) for k in keys], f"{key_col} string")
    return wh.cascade_delete(table, chosen)


# ---------------------------------------------------------------- streaming


def _stream_paths(spark: SparkSession, data_dir: str, purpose: str):
    from chainyard.streaming.jobs import StreamPaths

    root = work_dir(spark, purpose)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "aug_feed"))
    folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    # A stream reads a folder: the feed's own, or for a single file the one it lies in.
    return StreamPaths(source=path.toString() if folder else data_dir, output=f"{root}/output",
                       checkpoint=f"{root}/checkpoint", file_pattern=None if folder else "aug_feed.parquet")


def stream_shipment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep the first event row of each shipment naming an order."""
    from chainyard.streaming import jobs as streams

    return streams.shipment_dedup(spark, _stream_paths(spark, data_dir, "stream-dedup"))


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep each shipment's latest status up to date."""
    from chainyard.streaming import jobs as streams

    return streams.latest_status(spark, _stream_paths(spark, data_dir, "stream-latest"))


def stream_daily_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep running daily delay totals per carrier."""
    from chainyard.streaming import jobs as streams

    return streams.daily_carrier_delays(spark, _stream_paths(spark, data_dir, "stream-delays"))


def stream_shipment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and flag rows whose order is absent from the PO feed."""
    from chainyard.streaming import jobs as streams

    return streams.shipment_orphans(spark, _stream_paths(spark, data_dir, "stream-orphans"),
                                    read_po_feed(spark, data_dir))


def telemetry_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a folder split by event date; rows per date."""
    from chainyard.streaming import jobs as streams

    return streams.telemetry_snapshot(spark, _stream_paths(spark, data_dir, "snapshot"))


def stream_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and maintain the pairs whose latest reading needs reordering."""
    from chainyard.streaming import jobs as streams

    return streams.reorder_alerts(spark, _stream_paths(spark, data_dir, "stream-reorder"))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven extracts as CSV, read them back by header name, count mismatches."""
    from chainyard.plans.warehouse import csv_roundtrip as roundtrip

    return roundtrip(spark, _extracts(spark, data_dir), work_dir(spark, "csv"))


# ---------------------------------------------------------------- models


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units forecast per SKU over the 28-day holdout."""
    from chainyard.plans.forecast import forecast_demand

    return forecast_demand(read_aug_feed(spark, data_dir))


def delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay hours of delivered shipment events after the cut-off date."""
    from chainyard.plans.forecast import predict_delays

    return predict_delays(read_aug_feed(spark, data_dir))


def forecast_learning_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units per SKU, each forecast from the months before and buffered by earlier misses."""
    from chainyard.plans.sales import monthly_forecasts
    from chainyard.sources.feeds import read_table

    return monthly_forecasts(read_table(spark, data_dir, "warehouse_demand"))


# ---------------------------------------------------------------- planning


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue by month and product type, with all subtotals."""
    from chainyard.plans.sales import sales_breakdown as breakdown

    return breakdown(read_aug_feed(spark, data_dir))


def replay_stock_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where stock runs out when recorded demand meets the reorder points in force, for three lead times."""
    from chainyard.plans.sales import replay_stock
    from chainyard.sources.feeds import read_table

    return replay_stock(read_aug_feed(spark, data_dir), read_table(spark, data_dir, "warehouse_demand"))


def replenishment_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended safety stock, reorder point and order quantity per warehouse and SKU."""
    from chainyard.plans.planning import replenishment_policy as plan

    aug = read_aug_feed(spark, data_dir)
    return plan(aug, aug.select("po_id", "sku_id", "po_date", "promised_delivery_date").distinct())


def sourcing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vendor orders for the recommended quantities, each line with the cheapest vendor not at risk."""
    from chainyard.plans.supply import sourcing_plan as plan

    orders = plan(replenishment_policy(spark, data_dir), read_aug_feed(spark, data_dir), vendor_risk_alerts(spark, data_dir))
    return _publish(spark, orders, "vendor_orders")


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spare stock moved to nearby warehouses below their reorder point."""
    from chainyard.plans.supply import stock_transfer_plan as plan
    from chainyard.sources.feeds import read_table

    return plan(read_aug_feed(spark, data_dir), read_table(spark, data_dir, "depot_list"))


def demand_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly discounts, competitor prices and web traffic move daily units, per product type."""
    from chainyard.plans.supply import demand_drivers as drivers

    return drivers(read_aug_feed(spark, data_dir))


def vendor_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors whose reliability or cost puts their agreements at risk, one row per alert."""
    from chainyard.plans.planning import vendor_risk_alerts as alerts

    return alerts(*_feeds(spark, data_dir))


def route_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-stop routes for open shipments with cross-dock flags."""
    from chainyard.plans.planning import route_plan as plan
    from chainyard.sources.feeds import read_table

    return plan(read_aug_feed(spark, data_dir), read_table(spark, data_dir, "warehouse_list"))


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-carrier shipments, deliveries, on-time share, mean delay and cost."""
    return _analytics().carrier_performance(read_aug_feed(spark, data_dir))
