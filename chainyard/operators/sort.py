"""Sorting with NULLs last, as the extracts are written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ascending multi-column sort; text by code point; NULLs last in each column."""
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_last() for c in columns])
