"""Integrity rules as set-based data-quality steps.

Spark does not enforce keys, checks or NOT NULL on Parquet tables, so every
rule of a ``TableSpec`` is evaluated here as a column expression: a row gets
``_failed``, the array of rule names it breaks. Foreign keys are one left join
each against the parent's distinct keys (no fan-out; adaptive execution
chooses broadcast or shuffle from the measured size and splits skewed
partitions). Primary-key repeats are counted with a window on the key, which
is unique after keep-first except where date coercion makes keys collide.

Rule names: ``primary_key``, ``foreign_key:<column>``, ``not_null:<column>``
and ``check:<first column named>``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainyard.operators.columns import null_safe_key
from chainyard.operators.dedup import mark_first
from chainyard.schema import TableSpec

FAILED = "_failed"


def coerce_dates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cut the spec's date columns to dates, skipping absent ones."""
    present = [c for c in spec.date_columns if c in df.columns]
    return df.withColumns({c: F.to_date(F.col(c)) for c in present}) if present else df


def apply_defaults(df: DataFrame, spec: TableSpec, load_time=None) -> DataFrame:
    """Supply absent columns with their defaults; an explicit NULL is left alone.

    With ``load_time``, the audit columns are set to that one timestamp.
    """
    types = dict(spec.columns)
    missing = {c: F.lit(v).cast(types[c]) for c, v in spec.defaults.items() if c not in df.columns}
    out = df.withColumns(missing) if missing else df
    if load_time is not None:
        stamp = F.lit(load_time).cast("timestamp")
        out = out.withColumns({"created_at": stamp, "updated_at": stamp})
    return out


def conform_to_table(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Table columns in table order, cast to their types, plus ``keep`` columns."""
    cols = [F.col(f"`{c}`").cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c)
            for c, t in spec.columns]
    return df.select(*cols, *[c for c in keep if c in df.columns])


def unknown_columns(df: DataFrame, spec: TableSpec, ignore: tuple[str, ...] = ()) -> list[str]:
    """Input columns the table lacks."""
    known = set(spec.column_names) | {c for c, _ in spec.all_columns} | set(ignore)
    return [c for c in df.columns if c not in known]


def parent_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL key values of a parent, as a one-column frame named ``_pk``."""
    return df.select(F.col(column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()


def key_may_repeat(spec: TableSpec) -> bool:
    """After keep-first, can two kept rows share a key? Only if date coercion changed a key column."""
    return any(k in spec.date_columns for k in spec.key)


def flag_rules(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None,
               families: tuple[str, ...] = ("primary_key", "foreign_key", "not_null", "check"),
               within: Column | None = None, first_per_key: bool = False) -> DataFrame:
    """Add ``_failed``: the names of the rules each row breaks; NULL operands pass.

    ``parents`` maps a parent table name to a frame holding its rows; a
    foreign key without an entry is not checked. ``within`` restricts the
    primary-key count to the rows it selects (for instance the kept rows).
    With ``first_per_key`` the rows were reduced to the first of each key
    before dates were cut, so keys can repeat only where a key column is a
    cut date; the primary-key count (a shuffle) is skipped elsewhere.
    """
    flags: list[Column] = []
    out = df
    if "primary_key" in families and (not first_per_key or key_may_repeat(spec)):
        scope = F.lit(True) if within is None else within
        # Rows outside the scope get a partition of their own (their order
        # value), so only kept rows, unique per key, share a window partition.
        spread = F.when(scope, F.lit(None)).otherwise(F.col("_ord")) if "_ord" in df.columns else F.lit(None)
        window = Window.partitionBy(*[F.col(f"`{k}`") for k in spec.key], scope, spread)
        out = out.withColumn("_pk_rows", F.count(F.lit(1)).over(window))
        flags.append(F.when(scope & (F.col("_pk_rows") > 1), F.lit("primary_key")))
    if "foreign_key" in families and parents:
        for i, fk in enumerate(spec.foreign_keys):
            if fk.parent not in parents:
                continue
            keys = parent_keys(parents[fk.parent], fk.parent_column).withColumnRenamed("_pk", f"_fk{i}")
            out = out.join(keys, out[fk.column] == keys[f"_fk{i}"], "left")
            broken = F.col(fk.column).isNotNull() & F.col(f"_fk{i}").isNull()
            flags.append(F.when(broken, F.lit(fk.rule)))
    if "not_null" in families:
        for c in spec.not_null:
            flags.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    if "check" in families:
        for chk in spec.checks:
            flags.append(F.when(~F.coalesce(F.expr(chk.sql), F.lit(True)), F.lit(chk.rule)))
    failed = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
    helper = ["_pk_rows"] + [f"_fk{i}" for i in range(len(spec.foreign_keys))]
    return out.withColumn(FAILED, failed).drop(*[h for h in helper if h in out.columns])


def explode_violations(flagged: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (row, broken rule): table_name, rule, row_key."""
    return flagged.select(
        F.lit(spec.name).alias("table_name"),
        F.explode(FAILED).alias("rule"),
        null_safe_key(spec.key).alias("row_key"),
    )


def staged_rows(extract: DataFrame, spec: TableSpec, kept_orders: DataFrame | None = None) -> DataFrame:
    """Every extract row marked for a load: ``_first`` and ``_orphan`` flags.

    Keep-first runs on the key before dates are coerced; dates are then cut;
    for a table with an orphan filter, a kept row whose foreign key is not
    among ``kept_orders`` (a one-column frame of parent keys) is an orphan.
    """
    staged = coerce_dates(mark_first(extract, spec.key), spec)
    if spec.orphan_filter is not None and kept_orders is not None:
        fk = spec.orphan_filter
        keys = parent_keys(kept_orders, fk.parent_column).withColumnRenamed("_pk", "_orph_key")
        staged = staged.join(keys, staged[fk.column] == keys["_orph_key"], "left")
        staged = staged.withColumn("_orphan", F.col("_first") & F.col("_orph_key").isNull()).drop("_orph_key")
    else:
        staged = staged.withColumn("_orphan", F.lit(False))
    return staged
