"""Headered CSV in and out, with values kept exactly.

Writing: a header row, NULL as an empty field, the empty string as ``""``,
leading and trailing white space kept (Spark's writer trims by default),
quotes escaped by doubling, dates and timestamps in ISO form.

Reading: every column is read as text and bound by its header name (an
explicit Spark schema would bind by position), the usual missing-value
tokens become NULL, and each column is cast to its declared type; an
integer written as ``5.0`` reads as 5 and a number written as ``NaN`` as NULL. ``multiLine`` keeps quoted line
breaks intact; it reads each part file in one task, so the writer bounds
their rows. ``large_csv`` reads a single large file in many.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text tokens read as missing values.
NULL_TOKENS = ("NA", "N/A", "null", "None")
# The wider set of tokens, the empty text included, that data-frame tools take for missing values.
MISSING_VALUES = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                  "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT + "XXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


#: Rows of one CSV part file. A part with quoted line breaks is read by one task, however large it is.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as a new CSV folder; with ``rows_per_file`` 0, each task writes one file."""
    df.write.options(**_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)


def _cast(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        number = text.cast("decimal(38,10)")
        # A fraction does not fit: casting its text fails, where casting the number would cut it off.
        return F.when(number % 1 == 0, number.cast(dtype)).otherwise(text.cast(dtype))
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(text)
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(text)
    if isinstance(dtype, T.DateType):
        return F.to_date(text)
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(text.cast(dtype), F.lit(None).cast(dtype))
    return text.cast(dtype)


#: An unquoted empty field is NULL and a quoted one ("") the empty string: the
#: parser reports the first as its null value, so that value must not be "".
PARSER_OPTIONS = {**_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names in the first record."""
    return spark.read.options(**PARSER_OPTIONS).option("multiLine", "true").option("inferSchema", "false").csv(path).columns


def typed_columns(raw: DataFrame, schema: T.StructType, null_tokens: Iterable[str], path: str) -> DataFrame:
    """Text columns bound by name to ``schema`` and cast to its types, with ``null_tokens`` as NULL."""
    tokens = [*null_tokens, "\u0000"]
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        text = F.col(f"`{f.name}`")
        text = F.when(text.isin(tokens), F.lit(None)).otherwise(text)
        cols.append(_cast(text, f.dataType).alias(f.name))
    return raw.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             null_tokens: Iterable[str] = NULL_TOKENS, multiline: bool = True) -> DataFrame:
    """Read headered CSV, binding columns by header name and casting to ``schema``'s types.

    A declared column absent from the header is an error, as is a value
    that does not parse as its type.
    """
    raw = (spark.read.options(**PARSER_OPTIONS).option("multiLine", str(multiline).lower())
           .option("inferSchema", "false").option("enforceSchema", "false").csv(path))
    return typed_columns(raw, schema, null_tokens, path)
