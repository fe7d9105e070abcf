"""Candidates of the seven loads: every extract derived once, rows counted on the way."""

from __future__ import annotations

from chainyard.operators.dedup import first_duplicates, split_first
from chainyard.plans.extracts import PurchaseOrders, build_extracts, build_loads, rows_passed_over
from chainyard.plans.validation import load_audit, load_candidates, validate_extracts
from chainyard.plans.warehouse import Warehouse
from chainyard.schema import TABLE_BY_NAME
from tests.builders import aug, pos, ts


def test_parents_are_stored_with_their_counts(spark, sf001):
    feeds = [spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("aug_feed", "po_feed")]
    extracts = build_extracts(*feeds)
    loads = load_candidates(extracts)
    assert set(loads.kept) == {"product", "warehouse", "vendor", "purchase_order"}
    for name, extract in (("product", "products"), ("purchase_order", "purchase_orders")):
        assert not any("_feed" in file for file in loads.of(name).inputFiles())
        read = extracts[extract].count()
        assert loads.seen[name] == {"rows_read": read, "duplicates_dropped": read - loads.of(name).count()}
    assert set(load_candidates(extracts, foreign_keys=False).kept) == {"purchase_order"}


def test_audit_of_a_few_rows(spark):
    feed = aug(spark, [{"sku_id": "S1", "product_type": "a"}, {"sku_id": "S1", "product_type": "b"},
                       {"shipment_id": "H1", "order_id": "PO1"}, {"shipment_id": "H2", "order_id": "PO2"}])
    audit = {r["table_name"]: r for r in load_audit(build_extracts(feed, pos(spark, [{"po_id": "PO1"}]))).collect()}
    assert audit["product"]["rows_read"] == 3 and audit["product"]["duplicates_dropped"] == 1
    assert audit["shipment"]["orphans_dropped"] == 1 and audit["shipment"]["rows_loadable"] == 1
    assert all(r["rows_read"] == r["duplicates_dropped"] + r["orphans_dropped"] + r["rows_loadable"] for r in audit.values())


def test_empty_feeds(spark):
    extracts = build_extracts(aug(spark, []), pos(spark, []))
    audit = load_audit(extracts).collect()
    assert len(audit) == 7 and all(r["rows_read"] == r["duplicates_dropped"] == r["rows_loadable"] == 0 for r in audit)
    assert validate_extracts(extracts).count() == 0


def test_first_purchase_orders_are_known_before_rows_are_paired(spark):
    feed = aug(spark, [{"po_id": p, "manufacturing_costs": float(c)} for c in (3, 1, 2) for p in (None, "PO1", "PO3")])
    orders = pos(spark, [{"po_id": p, "po_qty": float(q)} for q in (2, 1) for p in (None, "PO1", "PO2")])
    rows = build_extracts(feed, orders)["purchase_orders"]
    key = ["po_id", "po_qty", "manufacturing_costs"]
    marked = sorted(map(str, rows.where("_first").select(*key).collect()))
    assert marked == sorted(map(str, split_first(rows.drop("_first"), ["po_id"]).where("_first").select(*key).collect()))
    assert len(marked) == 3 and rows.count() == 14


def test_a_load_stages_only_the_rows_it_keeps(spark, scratch):
    wh = Warehouse(spark, "staged_rows", f"{scratch}/db")
    wh.create_tables()
    orders = build_extracts(aug(spark, [{"manufacturing_costs": float(c)} for c in range(20)]), pos(spark, [{}] * 20))["purchase_orders"]
    staged, seen = wh.stage(TABLE_BY_NAME["purchase_order"], orders, ts("2024-01-01"))
    assert staged.count() == 1 and seen == {"rows": 400, "dups": 399, "orphans": 0}


def test_loads_need_no_pairs_of_purchase_orders(spark, scratch):
    feed = aug(spark, [{"po_id": p, "sku_id": "S1", "vendor_id": "V1", "product_type": "a", "defect_rate": 0.1,
                        "manufacturing_costs": float(c)} for c in range(12) for p in (None, "PO1", "PO3")])
    orders = pos(spark, [{"po_id": p, "sku_id": "S1", "vendor_id": "V1", "po_qty": float(q)} for q in range(12) for p in (None, "PO1", "PO2")])
    names = ("products", "vendors", "purchase_orders")
    found, stored = [], []
    for extracts in (build_extracts(feed, orders), build_loads(feed, orders)):
        wh = Warehouse(spark, f"aside_{len(found)}", f"{scratch}/{len(found)}")
        wh.load_passing({name: extracts[name] for name in names}, ts("2024-01-01"))
        aside = wh.set_aside("purchase_order")
        found.append(sorted(map(str, aside.select(*sorted(aside.columns)).collect())))
        stored.append(spark.read.parquet(wh.store.folders()["_aside_purchase_order"]).count())
    assert found[0] == found[1] and len(found[0]) == 300
    assert stored == [300, 3 + 36 + 36]
    assert rows_passed_over(extracts["purchase_orders"]) == 297


def test_first_repeats_need_no_pairs_of_purchase_orders(spark):
    feed = aug(spark, [{"po_id": p, "manufacturing_costs": float(c)} for c in range(9) for p in (None, "PO1")])
    orders = pos(spark, [{"po_id": p, "po_qty": float(q)} for q in range(9) for p in ("PO2", None, "PO1")])
    sides = PurchaseOrders.of(feed, orders)
    few = sides.beginning(5)
    assert few.count() == 9 * (1 + 6 + 6)
    assert first_duplicates(few, ["po_id"]).collect() == first_duplicates(sides.pairs(mark=True), ["po_id"]).collect()
