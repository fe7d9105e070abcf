"""Refreshing the warehouse as its feeds grow, and reporting what each refresh did to the tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard.plans.warehouse import Warehouse, write_all_extracts
from chainyard.schema import TABLES, TableSpec

#: Each delivery holds the rows dated before its day; the last one holds all.
DELIVERIES = (dt.date(2023, 1, 1), dt.date(2024, 1, 1), None)


def changes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows held after, and keys added, removed and changed, NULL equal to NULL; one row.

    The load's own times don't count as a change. Keys are unique on both sides.
    """
    content = F.struct(*[F.col(c) for c in spec.column_names if c not in spec.key])
    sides = before.select(*spec.key, F.lit(0).alias("_side"), content.alias("_row")).unionAll(
        after.select(*spec.key, F.lit(1).alias("_side"), content.alias("_row")))
    keys = sides.groupBy(*spec.key).agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"),
                                        F.min("_row").alias("_low"), F.max("_row").alias("_high"))
    both = F.col("_first") < F.col("_last")
    return keys.agg(
        F.lit(spec.name).alias("table_name"), F.count_if(F.col("_last") == 1).alias("row_count"),
        F.count_if(F.col("_first") == 1).alias("added"), F.count_if(F.col("_last") == 0).alias("removed"),
        F.count_if(both & ~F.col("_low").eqNullSafe(F.col("_high"))).alias("changed"))


def refresh_in_deliveries(wh: Warehouse, aug: DataFrame, pos: DataFrame, extract_dir: str,
                          deliveries: Sequence[dt.date | None] = DELIVERIES) -> DataFrame:
    """Rebuild extracts and tables after each delivery, starting from empty tables.

    A feed row belongs to every delivery from its day on; one without a date
    belongs to all. Rows that break a rule are set aside. Returns one row per
    delivery and table.
    """
    wh.recreate()
    reports = []
    for number, day in enumerate(deliveries, 1):
        old = {spec.name: wh.read(spec.name) for spec in TABLES}
        dated = [(aug, "event_timestamp"), (pos, "po_date")]
        feeds = [rows if day is None else rows.where(F.col(c).isNull() | (F.to_date(c) < F.lit(day))) for rows, c in dated]
        write_all_extracts(wh.spark, *feeds, extract_dir)
        wh.build(extract_dir, strict=False)
        reports += [changes(old[spec.name], wh.read(spec.name), spec).select(F.lit(number).alias("delivery"), "*") for spec in TABLES]
    return reduce(lambda a, b: a.unionByName(b), reports)
