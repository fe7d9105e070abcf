"""Tables change together or not at all, and bad rows are set aside. All rows are made up."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from chainyard.plans.warehouse import LoadRejected, Warehouse
from chainyard.sources.store import TableStore
from tests.test_warehouse import LOAD_TIME, extract, load_parents, orders, products, shipment, SHIP, vendors


def test_tables_are_replaced_together(spark, scratch):
    store = TableStore(spark, scratch + "/")
    assert store.folders() == {} and store.superseded() == []
    one, two = spark.range(1), spark.range(2)
    store.replace({"a": one, "b": one})
    before, opened = store.folders(), store.read("a")
    broken = two.select(F.when(F.col("id") == 1, F.raise_error("lost")).otherwise("x").alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.replace({"a": two, "b": broken})
    assert store.folders() == before
    store.replace({"a": two})
    assert (store.read("a").count(), store.read("b").count(), opened.count()) == (2, 1, 1)
    assert before["a"] in store.superseded() and before["b"] not in store.superseded()
    store.commit({"a": None})
    assert list(store.folders()) == ["b"]


def test_a_writer_takes_up_the_changes_of_a_faster_one(spark, scratch, monkeypatch):
    slow, fast = TableStore(spark, scratch), TableStore(spark, scratch)
    slow.replace({"a": spark.range(1)})
    newest, once = slow._newest, []

    def late():
        found = newest()
        if not once:
            once.append(fast.new_folder("b"))
            monkeypatch.setattr("chainyard.sources.store._ADDING", __import__("threading").Lock())
            fast.commit({"b": once[0]})
        return found

    monkeypatch.setattr(slow, "_newest", late)
    slow.commit({"c": slow.new_folder("c")})
    assert sorted(fast.folders()) == ["a", "b", "c"]


@pytest.fixture()
def wh(spark, tmp_path):
    w = Warehouse(spark, database=f"s_{uuid.uuid4().hex[:8]}", location=str(tmp_path / "db"))
    w.create_tables()
    return w


def test_bad_rows_are_set_aside_or_fail_a_strict_load(spark, wh):
    load_parents(spark, wh)
    wh.load("shipment", extract(spark, SHIP, [shipment("SH1", "PO1")]), LOAD_TIME)
    rows = orders(spark, ("PO1", "S1", "V1"), ("PO2", "S404", "V1"), ("PO2", "S1", "V1"), (None, "S1", None))
    with pytest.raises(LoadRejected) as caught:
        wh.load("purchase_order", rows, LOAD_TIME, strict=True)
    assert caught.value.breaches == {"foreign_key:sku_id": 1, "not_null:vendor_id": 1}
    assert wh.read("shipment").count() == 1
    report = wh.load("purchase_order", rows, LOAD_TIME)
    assert [r.po_id for r in wh.read("purchase_order").collect()] == ["PO1"] and wh.read("shipment").count() == 0
    assert (report.duplicates_dropped, report.rows_written, report.set_aside) == (1, 1, caught.value.breaches)
    aside = {r.po_id: (r.sku_id, r.reasons) for r in wh.set_aside("purchase_order").collect()}
    assert aside == {"PO2": ("S404", ["foreign_key:sku_id"]), None: ("S1", ["not_null:vendor_id"])}


def test_a_load_that_stops_midway_changes_no_table(spark, wh, monkeypatch):
    load_parents(spark, wh)
    held = {t: wh.read(t).collect() for t in ("vendor", "purchase_order")}
    with monkeypatch.context() as stopped:
        stopped.setattr(TableStore, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            wh.load("vendor", vendors(spark, "V9"), LOAD_TIME)
        with pytest.raises(KeyboardInterrupt):
            wh.cascade_delete("product", products(spark, "S1").select("sku_id"))
    assert {t: wh.read(t).collect() for t in held} == held
    # Stopped between the record and the catalog: the tables have changed, and the next run lets SQL see it.
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            wh.load("vendor", vendors(spark, "V9"), LOAD_TIME)
    wh.create_tables()
    assert [r.vendor_id for r in spark.table(wh.qualified("vendor")).collect()] == ["V9"]
    assert spark.table(wh.qualified("purchase_order")).count() == wh.read("purchase_order").count() == 0


def test_another_session_finds_the_tables_by_their_folder(spark, wh):
    wh.load("product", products(spark, "S1"), LOAD_TIME)
    again = Warehouse(spark, database=f"s_{uuid.uuid4().hex[:8]}", location=wh.location)
    again.create_tables()
    assert [r.sku_id for r in spark.table(again.qualified("product")).collect()] == ["S1"]
