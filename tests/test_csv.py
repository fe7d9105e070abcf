"""CSV sink and source keep values exactly."""

from __future__ import annotations

import os

from chainyard.sources.csv import read_csv, write_csv


def test_values_survive_and_tokens_read_as_null(spark, tmp_path):
    schema = "name string, qty bigint, price double"
    # Made-up values covering quotes, commas, white space and non-ASCII text.
    df = spark.createDataFrame([('a"b', 5, 1.5), (" padded ", None, None), ("", 1, 0.1 + 0.2),
                                ("x,y", 2, -0.0), ("Łódź 北岸", 3, 1e300)], schema)
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_reading_hand_written_csv(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # A made-up file as another tool might write it.
    (folder / "part.csv").write_text('qty,name\n5.0,NA\n,"a""b"\n7,None\n', encoding="utf-8")
    back = read_csv(spark, str(folder), spark.createDataFrame([], "name string, qty bigint").schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(None, 5), ('a"b', None), (None, 7)], key=str)
    assert os.path.exists(folder / "part.csv")


def test_stored_order_does_not_depend_on_split_size(spark, tmp_path):
    from chainyard.operators.dedup import keep_first
    from chainyard.sources.feeds import with_stored_order

    folder = tmp_path / "many"
    folder.mkdir()
    # Made-up rows: keys repeat so that the first row of each key depends on file order.
    lines = ["k,v"] + [f"K{i % 7},{i}" for i in range(400)]
    (folder / "a.csv").write_text("\n".join(lines[:201]) + "\n", encoding="utf-8")
    (folder / "b.csv").write_text("\n".join(["k,v"] + lines[201:]) + "\n", encoding="utf-8")
    schema = spark.createDataFrame([], "k string, v bigint").schema
    expected = {f"K{i}": i for i in range(7)}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128MB", "256"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = with_stored_order(read_csv(spark, str(folder), schema, multiline=False), row_index=False)
            got = {r["k"]: r["v"] for r in keep_first(rows, ["k"]).collect()}
            assert got == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_part_files_hold_a_bounded_number_of_rows(spark, scratch):
    rows = spark.range(25).coalesce(1)
    write_csv(rows, f"{scratch}/parts", rows_per_file=10)
    back = read_csv(spark, f"{scratch}/parts", rows.schema)
    assert len(back.inputFiles()) == 3 and sorted(r["id"] for r in back.collect()) == list(range(25))
