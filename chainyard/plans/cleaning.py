"""The augmented feed made consistent: one spelling, no impossible values, no repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard.schema import AUG_FEED_COLUMNS, AUG_TYPES, TABLES
from chainyard.sources.staging import stage

UPPER_CASE = ("sku_id", "warehouse_id", "vendor_id", "po_id", "shipment_id", "order_id")
LOWER_CASE = ("product_type", "status", "inspection_results")
ONE_SPELLING = ("location", "supplier_name", "shipping_carrier")
BLANKS = " \t\r\n"


def _is_raw(column: str) -> bool:
    return column.endswith("_original")


def tidy_values(aug: DataFrame) -> DataFrame:
    """Trim texts, turn empty texts and NaN into NULL, and bring ids and codes to one case."""
    cols = []
    for name, dtype in AUG_FEED_COLUMNS:
        value = F.col(name)
        if not _is_raw(name) and dtype == "string":
            value = F.btrim(value, F.lit(BLANKS))
            value = F.when(value != "", value)
            if name in UPPER_CASE:
                value = F.upper(value)
            elif name in LOWER_CASE:
                value = F.lower(value)
            if name == "status":
                value = F.replace(value, F.lit(" "), F.lit("_"))
        elif not _is_raw(name) and dtype == "double":
            value = F.when(~F.isnan(value), value)
        cols.append(value.alias(name))
    return aug.select(*cols)


def unify_spelling(df: DataFrame, column: str, counted: DataFrame) -> DataFrame:
    """Values equal in lower case all take the spelling on most rows of ``counted``, ties by smallest code points.

    Only spellings that change are joined back, so the joined side stays small.
    """
    counts = counted.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(F.lower(column).alias("_low")).agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col(column).alias("spelling"))).alias("_best"))
    changes = (counts.join(best, F.lower(column) == F.col("_low"))
               .filter(F.col(column) != F.col("_best.spelling"))
               .select(F.col(column).alias("_from"), F.col("_best.spelling").alias("_to")))
    return (df.join(changes, F.col(column) == F.col("_from"), "left")
            .withColumn(column, F.coalesce("_to", column)).drop("_from", "_to"))


def drop_impossible_values(df: DataFrame) -> DataFrame:
    """Values that break a value rule of a warehouse table become NULL; all rules judge the given values."""
    rules = {c.column: c.sql for t in TABLES for c in t.checks
             if c.column in AUG_TYPES and not _is_raw(c.column)}
    # The rules are stated for the tables, where the event time is a date.
    judged = df.withColumns({"_event_time": F.col("event_timestamp"), "event_timestamp": F.to_date("event_timestamp")})
    return judged.select(*[
        F.when(F.coalesce(F.expr(rules[c]), F.lit(True)), F.col(c)).alias(c) if c in rules
        else F.col("_event_time").alias(c) if c == "event_timestamp" else F.col(c)
        for c in df.columns])


def drop_repeats(df: DataFrame, order: str) -> DataFrame:
    """Of rows equal in every column but ``order``, NULL equal to NULL, the one with the smallest ``order``.

    Few rows of a wide table repeat, so whole rows are compared only where their
    hashes are equal; all others stay where they are read.
    """
    # Minus zero equals zero and is kept as zero, as in any grouping.
    df = df.withColumns({name: F.col(f"`{name}`") + F.lit(0.0) for name, dtype in df.dtypes if dtype == "double"})
    content = [c for c in df.columns if c != order]
    # Stored, so that the given rows are worked out once.
    rows, whole = stage(df, "rows-to-compare"), F.xxhash64(*[F.col(f"`{c}`") for c in content])
    # Stored, so that Spark knows how few they are when it plans the joins.
    shared = stage(rows.groupBy(whole.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"), "shared-hashes")
    alone, alike = [rows.join(shared, whole == F.col("_hash"), how) for how in ("left_anti", "left_semi")]
    first = alike.groupBy(*[F.col(f"`{c}`") for c in content]).agg(F.min(order).alias(order))
    return alone.unionByName(first)


def clean_feed(aug: DataFrame) -> DataFrame:
    """The cleaned feed; of rows equal in all but ``feed_row`` the first stays. Cleaning twice changes nothing."""
    df = tidy = tidy_values(aug)
    for column in ONE_SPELLING:
        # Counted before the other columns' joins, which don't change this one.
        df = unify_spelling(df, column, tidy)
    return drop_repeats(drop_impossible_values(df), "feed_row").select(*[c for c, _ in AUG_FEED_COLUMNS])
