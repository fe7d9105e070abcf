"""Column operators on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chainyard.operators.columns import assign_columns, drop_nulls, fill_nulls, project


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(1, "a", 1.5), (2, None, None), (None, "c", float("nan"))], "id int, `the name` string, x double")


def test_project_keeps_the_order_asked_for(rows):
    assert project(rows, ["x", "the name"]).columns == ["x", "the name"]
    with pytest.raises(AnalysisException):
        project(rows, ["id", "absent"])


def test_assign_overwrites_and_adds(rows):
    out = assign_columns(rows, {"x": 4.5, "twice": F.col("id") * 2})
    assert [tuple(r) for r in out.collect()] == [(1, "a", 4.5, 2), (2, None, 4.5, 4), (None, "c", 4.5, None)]


def test_drop_nulls(rows):
    assert [r["id"] for r in drop_nulls(rows, ["the name"]).collect()] == [1, None]
    assert [r["id"] for r in drop_nulls(rows, ["id", "the name"]).collect()] == [1]
    assert drop_nulls(rows, ["x"]).count() == 2  # not a number is a value
    assert drop_nulls(rows, []).count() == 3


def test_fill_nulls_skips_absent_columns(rows):
    out = fill_nulls(rows, {"the name": "none", "absent": 1})
    assert [r["the name"] for r in out.collect()] == ["a", "none", "c"] and out.columns == rows.columns
    assert fill_nulls(rows, {"absent": 1}).count() == 3


def test_missing_values_reach_the_scan_as_filters(spark, sf001, capsys):
    drop_nulls(spark.read.parquet(f"{sf001}/aug_feed.parquet"), ["order_id"]).select("order_id").explain()
    assert "PushedFilters: [IsNotNull(order_id)]" in capsys.readouterr().out
