"""Joins as the extracts need them: NULL keys match, keys stay single.

No side is forced to broadcast: Catalyst and adaptive execution pick the
strategy from measured sizes, since both feeds grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_enrich(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left equi-join where NULL keys match each other; the right key columns are dropped.

    Every left row appears once per matching right row, or once with NULLs.
    """
    renamed = right
    for k in key:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in key:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in key])


#: Pairs of one key that a task of ``split_left_enrich`` may write.
MOST_PAIRS = 4_000_000


def split_left_enrich(left: DataFrame, right: DataFrame, key: str, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """``left_enrich`` for keys whose pairs are too many for one task, such as a NULL key on both sides.

    Spark splits a hot key by the bytes a task reads, but two small inputs can
    make a huge output. Here rows are counted per key on both sides first. A key
    with more than ``most_pairs`` pairs is laid out as a grid: left rows are dealt
    to its rows, right rows to its columns, and each cell is joined on its own.
    Rows are dealt by their content, so a repeated task deals them alike.
    """
    side = isqrt(most_pairs)
    name, own = F.col(f"`{key}`"), "_grid_key"
    sizes = (left.select(name.alias(own), F.lit(1).alias("l"), F.lit(0).alias("r"))
             .unionAll(right.select(name.alias(own), F.lit(0).alias("l"), F.lit(1).alias("r")))
             .groupBy(own).agg(F.sum("l").alias("l"), F.sum("r").alias("r")).where(F.col("l") * F.col("r") > most_pairs)
             .select(own, F.ceil(F.col("l") / side).alias("_rows"), F.ceil(F.col("r") / side).alias("_columns")))

    def dealt(rows: DataFrame, by: str, copied: str) -> DataFrame:
        # The grids are fewer than the output's rows by the factor most_pairs, so they fit into every task.
        marked = rows.join(F.broadcast(sizes), rows[key].eqNullSafe(sizes[own]), "left").drop(own)
        part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.coalesce(by, F.lit(1)))
        return marked.select(*[F.col(f"`{c}`") for c in rows.columns], part.alias(f"{by}_at"), F.coalesce(copied, F.lit(1)).alias("_copies"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(copied, F.lit(1)) - 1)).alias(f"{copied}_at"))

    cells = ["_rows_at", "_columns_at"]
    ours = dealt(left, "_rows", "_columns")
    theirs = dealt(right, "_columns", "_rows").drop("_copies").withColumn("_matched", F.lit(True))
    joined = left_enrich(ours, theirs, [key, *cells])
    # A copied left row has a partner in some column of its grid, but not in every one.
    return joined.where(F.col("_matched").isNotNull() | (F.col("_copies") == 1)).drop(*cells, "_copies", "_matched")


def fk_filter(df: DataFrame, column: str, keys: DataFrame, key_column: str,
              keep: bool = True) -> DataFrame:
    """Rows whose ``column`` value is among ``keys[key_column]`` (or, with keep=False, is not).

    Plain equality: a NULL value is never among the keys, like SQL ``IN``.
    """
    parent = keys.select(F.col(key_column).alias("_fk_key")).distinct()
    cond = df[column] == parent["_fk_key"]
    if keep:
        return df.join(parent, cond, "left_semi")
    return df.join(parent, cond, "left_anti")
