"""Reading the two feeds and the shipped lists.

Feeds carry ``feed_row``, the position of a line in the feed; it defines
"first" and "last" everywhere. Lists without such a column get their order
from storage: files by path, rows by position within a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainyard.schema import AUG_FEED_COLUMNS, PO_FEED_COLUMNS

ORDER = "_ord"
SUB_ORDER = "_sub"
ORDER_COLUMNS = (ORDER, SUB_ORDER)
#: True for the first row of its table's key. Extracts may bring this mark; see ``operators.dedup.mark_first``.
FIRST = "_first"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by name."""
    return spark.read.parquet(table_path(data_dir, name))


SPARK_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def feed_schema(columns: tuple[tuple[str, str], ...]) -> T.StructType:
    return T.StructType([T.StructField(c, SPARK_TYPES[t], True) for c, t in columns])


AUG_FEED_SCHEMA = feed_schema(AUG_FEED_COLUMNS)
PO_FEED_SCHEMA = feed_schema(PO_FEED_COLUMNS)


def read_aug_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The augmented feed with its declared schema; absent columns read as NULL."""
    return spark.read.schema(AUG_FEED_SCHEMA).parquet(table_path(data_dir, "aug_feed"))


def read_po_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PO feed with its declared schema; absent columns read as NULL."""
    return spark.read.schema(PO_FEED_SCHEMA).parquet(table_path(data_dir, "po_feed"))


def column_check(spark: SparkSession, feeds: dict[str, DataFrame]) -> DataFrame:
    """Compare each feed's columns with those the jobs use.

    One row per expected column: feed, column_name, expected_type, actual_type
    (NULL when absent) and status 'ok', 'missing' or 'wrong_type'. Only the
    schemas are read, so this runs before any job touches the data.
    """
    expected = {"aug_feed": AUG_FEED_COLUMNS, "po_feed": PO_FEED_COLUMNS}
    rows = []
    for feed, columns in expected.items():
        actual = {f.name: f.dataType.simpleString() for f in feeds[feed].schema.fields} if feed in feeds else {}
        for name, typ in columns:
            found = actual.get(name)
            status = "missing" if found is None else ("ok" if found == typ else "wrong_type")
            rows.append((feed, name, typ, found, status))
    schema = "feed string, column_name string, expected_type string, actual_type string, status string"
    return spark.createDataFrame(rows, schema)


def with_stored_order(df: DataFrame, row_index: bool = True) -> DataFrame:
    """Add ``_ord`` and ``_sub``, which order rows as they are stored: files by path, rows by position.

    ``_ord`` is the (file path, block start) a row was read from, a struct
    that compares field by field. With ``row_index`` (Parquet) ``_sub`` is
    the row's index in its file; otherwise (CSV and other text files, which
    have no row index) it is a monotonically increasing id, which grows with
    the position inside a block. Both are plain column expressions: no
    shuffle, window or join.
    """
    if row_index:
        block = F.lit(0).cast("bigint")
        position = F.col("_metadata.row_index")
    else:
        block = F.col("_metadata.file_block_start")
        position = F.monotonically_increasing_id()
    return df.select("*", F.struct(F.col("_metadata.file_path").alias("file"), block.alias("block")).alias(ORDER),
                     position.alias(SUB_ORDER))
