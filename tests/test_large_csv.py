"""One CSV file read by many tasks gives the rows that were written. All values are made up."""

from __future__ import annotations

import csv
import random

import pytest

from chainyard.sources.csv import MISSING_VALUES
from chainyard.sources.large_csv import read_large_csv

SCHEMA = "id bigint, name string, price double, day date"


@pytest.fixture()
def small_blocks(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def write(path, rows, end="\n", header=("name", "id", "day", "price")):
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(header)
        out.writerows(rows)


@pytest.mark.parametrize("end, batch", [("\n", 10_000), ("\r\n", 3)])
def test_many_tasks_read_one_file(spark, scratch, small_blocks, end, batch):
    r = random.Random(1)
    names = ["plain", "a,b", 'quo"ted', '"', "two\nlines", "\n\n", "carriage\r\nreturn", " spaced ", "漢字\n\"é\"", "x" * 2000, "l\n" * 900 + "\"", "n/a", ""]
    rows = [(r.choice(names), i, "2024-02-29" if i % 3 else "", r.choice(["1.5", "0.1", "5", ""])) for i in range(400)]
    write(f"{scratch}/feed.csv", rows, end)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        frame = read_large_csv(spark, f"{scratch}/feed.csv", spark.createDataFrame([], SCHEMA).schema, MISSING_VALUES)
        got = sorted((r["id"], r["name"], r["price"], str(r["day"] or "")) for r in frame.collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == [(i, name if name not in ("n/a", "") else None, float(p) if p else None, day) for name, i, day, p in rows]
    assert spark.read.text(f"{scratch}/feed.csv").rdd.getNumPartitions() > 20


def test_a_header_with_line_breaks_and_no_rows(spark, scratch, small_blocks):
    write(f"{scratch}/feed.csv", [], header=("name", "id", "day", "price", "long\n" * 400))
    assert read_large_csv(spark, f"{scratch}/feed.csv", spark.createDataFrame([], SCHEMA).schema).count() == 0
    write(f"{scratch}/more.csv", [("a", "5.0", "", "", "")], header=("name", "id", "day", "price", "long\n" * 400))
    assert read_large_csv(spark, f"{scratch}/more.csv", spark.createDataFrame([], SCHEMA).schema).first()["id"] == 5


@pytest.mark.parametrize("row", [("a", "5.5", "", ""), ("a", "x", "", ""), ("a", "1", "2024-13-01", ""), ("a", "1", "", "high")])
def test_a_value_of_another_type_fails(spark, scratch, row):
    write(f"{scratch}/feed.csv", [row])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|CANNOT_PARSE"):
        read_large_csv(spark, f"{scratch}/feed.csv", spark.createDataFrame([], SCHEMA).schema).collect()
