"""Refreshes under fixed names, and joins of keys with very many pairs. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from chainyard.operators.joins import left_enrich, split_left_enrich


def test_changes_between_versions_of_a_table(spark):
    from chainyard.plans.refresh import changes
    from chainyard.schema import PRODUCT

    schema = "sku_id string, product_type string"
    before = spark.createDataFrame([("same", "a"), ("gone", "a"), ("new type", "a"), ("lost type", "a"), (None, None)], schema)
    after = spark.createDataFrame([("same", "a"), ("here", "a"), ("new type", "b"), ("lost type", None), (None, None)], schema)
    assert tuple(changes(before, after, PRODUCT).first()) == ("product", 5, 1, 1, 2)


@pytest.mark.parametrize("most", [1, 9, 100, 10**9])
def test_split_join_equals_the_plain_one(spark, most):
    left = spark.createDataFrame([(k, i) for i, k in enumerate([None] * 40 + ["a"] * 30 + ["b", "c", "c", ""])], "k string, l int")
    right = spark.createDataFrame([(k, i % 11) for i, k in enumerate([None] * 50 + ["a"] + ["c"] * 20 + ["d"])], "k string, r int")
    rows = split_left_enrich(left, right, "k", most)
    assert rows.columns == ["k", "l", "r"]
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, left_enrich(left, right, ["k"]).collect()))


def test_pairs_of_one_key_are_spread(spark):
    left, right = (spark.range(300).selectExpr("CAST(NULL AS STRING) AS k", f"id AS {side}") for side in "lr")
    old = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    for setting, value in zip(old, ("20", "false", "-1")):
        spark.conf.set(setting, value)
    try:
        sizes = split_left_enrich(left, right, "k", 400).selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()
    finally:
        for setting, value in old.items():
            spark.conf.set(setting, value)
    assert sum(r["count"] for r in sizes) == 90_000 and max(r["count"] for r in sizes) < 12_000
