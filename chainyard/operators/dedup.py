"""Distinct and order-aware deduplication.

"First" and "last" always refer to explicit order columns, never to the
arbitrary survivor of ``dropDuplicates``. Keep-first and keep-last use
``row_number() == 1`` over a window partitioned by the key: Spark plans this
as a WindowGroupLimit that already keeps one row per key inside every map
task before the shuffle, so a key holding a large share of the rows sends one
row per task, not all of its rows, to a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainyard.sources.feeds import FIRST, ORDER, SUB_ORDER


def _order_columns(df: DataFrame, order: Sequence[str] | None) -> list[str]:
    if order is not None:
        return list(order)
    return [c for c in (ORDER, SUB_ORDER) if c in df.columns]


def distinct_rows(df: DataFrame, columns: Sequence[str], order_from: str = "feed_row", near: Sequence[str] = ()) -> DataFrame:
    """Distinct tuples of ``columns``, NULL equal to NULL.

    Each tuple carries ``_ord``, the smallest ``order_from`` holding it, so that
    the first-seen order survives. Plans as a hash aggregate with map-side
    combining. With ``near``, some of the columns, tuples that agree in those end
    up together, so that a later step by that key needs no shuffle of its own;
    it suits keys that hold few rows each.
    """
    if near:
        df = df.select(*[F.col(f"`{c}`") for c in columns], order_from).repartition(*[F.col(f"`{c}`") for c in near])
    return df.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.min(order_from).alias(ORDER))


def _ranked(df: DataFrame, key: Sequence[str], order: Sequence[str], descending: bool) -> DataFrame:
    cols = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in order]
    window = Window.partitionBy(*[F.col(f"`{k}`") for k in key]).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(window))


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """The first whole row of each key value (NULL is one key value)."""
    order_cols = _order_columns(df, order)
    return _ranked(df, key, order_cols, False).filter("_rn = 1").drop("_rn")


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """The last whole row of each key value (NULL is one key value)."""
    order_cols = _order_columns(df, order)
    return _ranked(df, key, order_cols, True).filter("_rn = 1").drop("_rn")


def split_first(df: DataFrame, key: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """All rows with ``_first``: true for the first row of its key, false for later ones.

    The order columns must identify a row. Rows are shuffled once, by their key.
    Those without any key value belong together only in name and may be a large
    share of all; they stay where they are and are compared with the first of
    them, which comes from an aggregate.
    """
    order_cols = _order_columns(df, order)
    keyed = reduce(or_, [F.col(f"`{k}`").isNotNull() for k in key])
    held = _ranked(df.where(keyed), key, order_cols, False).withColumn(FIRST, F.col("_rn") == 1).drop("_rn")
    rest = df.where(~keyed)
    first = (rest.agg(F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_m"))
             .select(*[F.col(f"_m.{c}").alias(f"_f_{c}") for c in order_cols]))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in order_cols])
    rest = rest.crossJoin(F.broadcast(first)).withColumn(FIRST, same).drop(*first.columns)
    return held.unionByName(rest)


def mark_first(df: DataFrame, key: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """``split_first``, unless the rows bring the mark with them.

    An extract that pairs rows can tell the first pair of a key from its two
    sides, which are far smaller than the pairs.
    """
    return df if FIRST in df.columns else split_first(df, key, order)


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, with ``extra_rows`` = rows - 1."""
    return (
        df.groupBy(*[F.col(f"`{k}`") for k in key])
        .agg((F.count(F.lit(1)) - 1).alias("extra_rows"))
        .filter("extra_rows > 0")
    )


def duplicate_rows(df: DataFrame, key: Sequence[str] | None = None, order: Sequence[str] | None = None) -> DataFrame:
    """Every row after the first of its key, in the given order.

    Without a key, whole rows are compared (order columns aside), so only
    exact repeats count; a load without a known key drops nothing else.
    """
    order_cols = _order_columns(df, order)
    if not key:
        df = df.drop(FIRST)
        key = [c for c in df.columns if c not in order_cols]
    return mark_first(df, key, order_cols).filter(~F.col("_first")).drop("_first")


def first_duplicates(df: DataFrame, key: Sequence[str] | None = None, order: Sequence[str] | None = None,
                     rows: int = 5) -> DataFrame:
    """The first ``rows`` duplicate rows in order, for a report (a distributed top-k)."""
    order_cols = _order_columns(df, order)
    return duplicate_rows(df, key, order_cols).orderBy(*order_cols).limit(rows)
