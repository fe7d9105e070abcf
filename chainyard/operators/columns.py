"""Column-level operators: projection, conforming, assignment, NULL handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns in the given order; an absent column is an error."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def project_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the wanted columns that exist, in the wanted order."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in columns if c in present])


def conform_columns(df: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Fix the column order and types; absent columns become typed NULLs."""
    present = set(df.columns)
    out = []
    for name, typ in columns:
        value = F.col(f"`{name}`") if name in present else F.lit(None)
        out.append(value.cast(typ).alias(name))
    return df.select(*out)


def assign_columns(df: DataFrame, values: Mapping[str, Column | object]) -> DataFrame:
    """Set columns to constants or expressions, overwriting existing ones."""
    return df.withColumns({c: v if isinstance(v, Column) else F.lit(v) for c, v in values.items()})


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with NULL in any listed column; plain conditions, which a Parquet scan can apply itself."""
    for c in columns:
        df = df.filter(F.col(f"`{c}`").isNotNull())
    return df


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant in the listed columns that exist."""
    present = {c: F.coalesce(F.col(f"`{c}`"), F.lit(v)) for c, v in values.items() if c in df.columns}
    return df.withColumns(present) if present else df


def backfill_column(df: DataFrame, column: str, expr: Column) -> DataFrame:
    """Compute ``column`` from ``expr`` where it is NULL, or wholly when absent."""
    if column in df.columns:
        return df.withColumn(column, F.coalesce(F.col(column), expr))
    return df.withColumn(column, expr)


def null_safe_key(columns: Iterable[str]) -> Column:
    """Key values joined by '|', dates as yyyy-MM-dd and NULL as an empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in columns])
