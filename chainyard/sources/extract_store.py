"""Writing and reading extract folders.

An extract is written as a folder of Parquet part files that keeps its order
columns (``_ord``, ``_sub``) beside the data, so that a later load can tell
the first row of a key. All extracts of one run become current together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chainyard.sources.feeds import FIRST, ORDER_COLUMNS
from chainyard.sources.store import TableStore


def current_extracts(spark: SparkSession, folder: str) -> Callable[[str], str]:
    """Path of an extract by name: its current version, or else a plain folder of that name."""
    versions = TableStore(spark, folder).folders()
    return lambda name: versions.get(name, f"{folder.rstrip('/')}/{name}")


def _missing(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet",
                 columns: tuple[tuple[str, str], ...] = (),
                 null_tokens: tuple[str, ...] | None = None) -> DataFrame | None:
    """The extract at ``path``, or None when it does not exist.

    ``fmt`` is "parquet" or "csv". A CSV extract is read by header name:
    the declared ``columns`` it holds get their types, order columns are
    bigint, and any other column is kept as text (so a load can reject it).
    Without order columns, rows are ordered as stored.
    """
    if fmt == "parquet":
        try:
            return spark.read.parquet(path)
        except AnalysisException as exc:
            if _missing(exc):
                return None
            raise
    if fmt != "csv":
        raise ValueError(f"unknown extract format {fmt!r}")
    from pyspark.sql import types as T

    from chainyard.sources.csv import NULL_TOKENS, read_csv
    from chainyard.sources.feeds import SPARK_TYPES, with_stored_order

    try:
        header = spark.read.option("header", "true").option("inferSchema", "false").csv(path).columns
    except AnalysisException as exc:
        if _missing(exc):
            return None
        raise
    declared = dict(columns) | {c: "bigint" for c in ORDER_COLUMNS} | {FIRST: "boolean"}
    schema = T.StructType([T.StructField(c, SPARK_TYPES[declared.get(c, "string")], True) for c in header])
    rows = read_csv(spark, path, schema, NULL_TOKENS if null_tokens is None else null_tokens)
    if all(c in header for c in ORDER_COLUMNS):
        return rows
    return with_stored_order(rows, row_index=False)


def without_order(df: DataFrame) -> DataFrame:
    return df.drop(*ORDER_COLUMNS, FIRST)
