"""Telling first rows from later ones shuffles whole rows once, however many there are."""

from __future__ import annotations

from chainyard.operators.dedup import keep_first, split_first
from chainyard.plans.extracts import LOADS
from chainyard.schema import DEMAND, INVENTORY
from chainyard.sources.feeds import read_aug_feed


def _shuffles(df) -> int:
    """Exchanges by a key in the plan, as they are for tables too large to broadcast."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_are_shuffled_once(spark):
    rows = spark.range(100).selectExpr("IF(id % 2 = 0, NULL, id % 5) AS k", "id AS _ord", "0L AS _sub")
    marked = split_first(rows, ["k"])
    assert _shuffles(marked) == 1
    assert sorted(r["_ord"] for r in marked.where("_first").collect()) == [0, 1, 3, 5, 7, 9]


def test_key_with_some_missing_parts_is_a_key(spark):
    rows = spark.createDataFrame([(None, "x", 3), (None, "x", 1), (None, None, 2), (None, None, 4), ("a", None, 5)],
                                 "a string, b string, _ord bigint")
    assert sorted(r["_ord"] for r in split_first(rows, ["a", "b"]).where("_first").collect()) == [1, 2, 5]


def test_readings_to_load_arrive_by_key(spark, sf001):
    aug = read_aug_feed(spark, sf001)
    for name, spec in (("inventory", INVENTORY), ("demand", DEMAND)):
        assert _shuffles(keep_first(LOADS[name](aug, None), spec.key)) == 1
