"""The seven-table warehouse: create, load with validation, cascade, count, preview.

Tables are Parquet tables of one catalog database. A load refreshes one
table from its extract:

1. keep the first row of each key in feed order, counting the rest;
2. cut date columns to dates;
3. for shipments, drop and count rows whose order is not a stored PO;
4. supply absent columns with their defaults and one load time;
5. stage the result as Parquet in the shared work folder, so the checks and
   the write read the same rows and the write never reads the table it
   replaces;
6. check not-NULL, value, foreign-key (against the stored parents) and
   primary-key rules in one aggregate. In a strict load any breach raises
   ``LoadRejected`` and leaves everything as it was; otherwise the rows that
   break a rule are set aside whole, with their reasons;
7. replace the table, empty every table that depends on it (a full refresh
   deletes every parent row, so every dependant row goes, as ON DELETE CASCADE
   would) and put the rows set aside in place, all at once.

A ``TableStore`` in the database's folder names the current rows of every table,
so a load or cascade that stops midway leaves all tables as they were. The
catalog's tables follow it for use in SQL; they are pointed at the new folders
one after another, and a run that stops there is made good by the next one.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from chainyard.operators.columns import null_safe_key
from chainyard.operators.dedup import first_duplicates
from chainyard.operators.joins import fk_filter
from chainyard.operators.quality import (
    FAILED,
    apply_defaults,
    conform_to_table,
    flag_rules,
    staged_rows,
    unknown_columns,
)
from chainyard.plans.extracts import AUDIT_COLUMNS, SIDE, PurchaseOrders, build_extracts, rows_passed_over, rows_to_load
from chainyard.schema import TABLE_BY_NAME, TABLE_EXTRACT, TABLES, TableSpec, descendants_of
from chainyard.session import run_together
from chainyard.sources.csv import MISSING_VALUES
from chainyard.sources.extract_store import current_extracts, read_extract
from chainyard.sources.feeds import FIRST, ORDER_COLUMNS
from chainyard.sources.staging import stage
from chainyard.sources.store import TableStore

log = logging.getLogger(__name__)

#: Before a table's name: the rows that its last load set aside.
ASIDE = "_aside_"


class LoadRejected(RuntimeError):
    """A load found rule violations and wrote nothing."""

    def __init__(self, table: str, breaches: dict[str, int]):
        self.table = table
        self.breaches = breaches
        detail = ", ".join(f"{rule}: {n}" for rule, n in sorted(breaches.items()))
        super().__init__(f"load of {table} rejected; rows breaking rules: {detail}")


@dataclass
class LoadReport:
    table: str
    rows_read: int = 0
    duplicates_dropped: int = 0
    orphans_dropped: int = 0
    rows_written: int = 0
    emptied: list[str] = field(default_factory=list)
    skipped: bool = False
    #: Rows set aside, by the rule they break; a row may break several.
    set_aside: dict[str, int] = field(default_factory=dict)


@dataclass
class UnkeyedReport:
    table: str
    repeated_rows: int
    first_repeats: list
    dropped: dict[str, int] = field(default_factory=dict)


def write_all_extracts(spark: SparkSession, aug: DataFrame, pos: DataFrame, out_dir: str,
                       fmt: str = "parquet") -> DataFrame:
    """Write the seven extracts under ``out_dir``, then replace the old copies together.

    Each extract's write is one job that reads only the columns it needs
    (Parquet column pruning), so together they read about one scan's worth
    of the feed without persisting it. Rows are counted while they are
    written (an observed metric), not by reading the folders back. Returns
    one row per extract with the rows written. ``fmt`` is "parquet" or
    "csv" (headered, NULL as an empty field, order columns included).
    """
    from chainyard.sources.csv import write_csv

    extracts = build_extracts(aug, pos)
    seen = {name: Observation(f"rows_{name}") for name in extracts}
    observed = {name: df.observe(seen[name], F.count(F.lit(1)).alias("rows")) for name, df in extracts.items()}
    store = TableStore(spark, out_dir)
    if fmt == "csv":
        store.replace(observed, write_csv)
    else:
        store.replace(observed)
    return spark.createDataFrame([(name, int(seen[name].get["rows"])) for name in extracts], "extract string, rows_written bigint")


def _safe_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


class Warehouse:
    """The seven tables in one catalog database.

    ``location`` places the database's folder (for instance on shared
    storage); without it Spark's warehouse folder is used.
    """

    def __init__(self, spark: SparkSession, database: str = "supply_chain", location: str | None = None):
        self.spark = spark
        self.database = _safe_name(database)
        self.location = location

    # ---------------------------------------------------------------- catalog

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{_safe_name(table)}`"

    def create_database(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    @property
    def store(self) -> TableStore:
        """Which folder holds the current rows of each table."""
        return TableStore(self.spark, self.spark.catalog.getDatabase(self.database).locationUri)

    def create_tables(self) -> None:
        """Create any of the seven tables that is missing; existing ones are kept."""
        self.create_database()
        held = self.store.folders().keys() | set(self.table_names())
        missing = [spec for spec in TABLES if spec.name not in held]
        if missing:
            self.store.replace({spec.name: self.spark.createDataFrame([], spec.ddl()) for spec in missing})
        self.publish()

    def publish(self) -> None:
        """Let the catalog's tables show the current rows."""
        known = set(self.table_names())
        for name, folder in self.store.folders().items():
            if name.startswith(ASIDE):
                continue
            if name not in known:
                ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(folder).schema)
                self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({ddl}) USING parquet LOCATION '{folder}'")
            else:
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")
                self.spark.catalog.refreshTable(self.qualified(name))

    def table_names(self) -> list[str]:
        """User tables of the database, by name (temporary views excluded)."""
        return sorted(t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary)

    def drop_all_tables(self) -> None:
        """Drop every table of the database, whatever it holds."""
        self.create_database()
        self.store.commit(dict.fromkeys(self.store.folders()))
        for name in self.table_names():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def recreate(self) -> None:
        self.drop_all_tables()
        self.create_tables()

    def read(self, table: str) -> DataFrame:
        """The rows the table holds now; later loads don't touch them."""
        folder = self.store.folders().get(table)
        return self.spark.read.parquet(folder) if folder else self.spark.table(self.qualified(table))

    def set_aside(self, table: str) -> DataFrame | None:
        """The rows that the table's last load set aside, whole, with their ``reasons``; None if it never did."""
        folder = self.store.folders().get(ASIDE + table)
        if not folder:
            return None
        rows = self.spark.read.parquet(folder)
        if SIDE not in rows.columns:
            return rows
        whole = rows.where(F.col(SIDE).isNull()).drop(SIDE, *ORDER_COLUMNS)
        later = PurchaseOrders.read(rows).pairs(mark=True).where(~F.col(FIRST)).withColumn("reasons", F.array(F.lit("duplicate")))
        return whole.unionByName(later.select(whole.columns))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the rows of several tables at once; if a write fails, all keep their old rows."""
        self.store.replace({name: self._typed(name, rows) for name, rows in tables.items()})
        self.publish()

    @staticmethod
    def _typed(table: str, rows: DataFrame) -> DataFrame:
        spec = TABLE_BY_NAME.get(table)
        return rows.select(*[F.col(c).cast(t).alias(c) for c, t in spec.all_columns]) if spec else rows

    def overwrite(self, table: str, rows: DataFrame) -> None:
        """Replace the rows of one table."""
        self.replace_all({_safe_name(table): rows})

    # ---------------------------------------------------------------- loads

    def stage(self, spec: TableSpec, extract: DataFrame | PurchaseOrders, load_time: dt.datetime) -> tuple[DataFrame, dict[str, int]]:
        """The rows a load keeps, with rule flags, staged as Parquet; and how many were read and dropped on the way."""
        more, extract = rows_passed_over(extract), rows_to_load(extract)
        odd = unknown_columns(extract, spec, (*ORDER_COLUMNS, FIRST))
        if odd:
            raise LoadRejected(spec.name, {f"unknown_column:{c}": 1 for c in odd})
        orders = self.read(spec.orphan_filter.parent) if spec.orphan_filter is not None else None
        seen = Observation()
        staged = apply_defaults(staged_rows(apply_defaults(extract, spec), spec, orders), spec, load_time).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.count_if(~F.col(FIRST)).alias("dups"), F.count_if("_orphan").alias("orphans"))
        kept = conform_to_table(staged.where(F.col(FIRST) & ~F.col("_orphan")), spec, ("created_at", "updated_at"))
        parents = {fk.parent: self.read(fk.parent) for fk in spec.foreign_keys
                   if spec.orphan_filter is None or fk != spec.orphan_filter}
        staged = stage(flag_rules(kept, spec, parents, first_per_key=True), f"load-{spec.name}")
        counts = seen.get
        return staged, counts | {"rows": counts["rows"] + more, "dups": counts["dups"] + more}

    def load(self, table: str, extract: DataFrame | PurchaseOrders | None, load_time: dt.datetime | None = None,
             strict: bool | None = None) -> LoadReport:
        """Refresh one table from its extract; see the module notes for the steps.

        ``strict`` says whether a row that breaks a rule fails the load or is set
        aside; left out, the table's own setting holds.
        """
        spec = TABLE_BY_NAME[table]
        if extract is None:
            log.warning("extract for %s not found; skipping its load", table)
            return LoadReport(table, skipped=True)
        load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        staged, summary = self.stage(spec, extract, load_time)
        sound = F.size(FAILED) == 0
        by_rule = staged.select(F.explode(FAILED).alias("rule")).groupBy("rule").count()
        written, broken = run_together([staged.filter(sound).count, by_rule.collect])
        breaches = {r["rule"]: r["count"] for r in broken}
        if breaches and (spec.strict if strict is None else strict):
            raise LoadRejected(table, breaches)
        if summary["dups"]:
            log.warning("%s: dropped %d rows after the first of their key", table, summary["dups"])
        if summary["orphans"]:
            log.warning("%s: dropped %d rows whose parent row is missing", table, summary["orphans"])
        if breaches:
            log.warning("%s: set rows aside that break rules: %s", table, breaches)
        emptied = descendants_of(table)
        aside = staged.filter(~sound).withColumn("reasons", F.array_sort(F.array_distinct(FAILED)))
        self.replace_all({table: staged.filter(sound), ASIDE + table: aside.drop(FAILED)}
                         | {child: staged.sparkSession.createDataFrame([], TABLE_BY_NAME[child].ddl()) for child in emptied})
        return LoadReport(table, summary["rows"], summary["dups"], summary["orphans"], written, emptied,
                          set_aside=breaches)

    def build(self, extract_dir: str, recreate: bool = False, load_time: dt.datetime | None = None,
              fmt: str = "parquet", strict: bool | None = None) -> tuple[DataFrame, list[LoadReport]]:
        """Create (or drop and recreate) the tables and load all seven, parents first.

        Extracts are those that ``write_all_extracts`` left in ``extract_dir``, or
        folders there named after the extract, in ``fmt`` ("parquet" or "csv").
        ``strict`` is passed to every load. A missing extract folder is skipped with a warning. The first load that
        fails stops the build and raises; tables loaded before it keep their
        new rows. Returns the row counts and one report per table.
        """
        if recreate:
            self.recreate()
        else:
            self.create_tables()
        reports, folders = [], current_extracts(self.spark, extract_dir)
        for spec in TABLES:
            extract = read_extract(self.spark, folders(TABLE_EXTRACT[spec.name]), fmt, spec.columns)
            reports.append(self.load(spec.name, extract, load_time, strict))
        return self.row_counts(), reports

    def load_unkeyed(self, table: str, rows: DataFrame,
                     filters: Sequence[tuple[str, DataFrame]] = ()) -> UnkeyedReport:
        """Replace a table that declares no key, keeping the rows that pass every filter.

        Whole repeated rows are reported but kept. A filter is a column and a
        one-column frame of its allowed values; NULL passes none, and a filter
        on an absent column is skipped. ``rows`` may carry order columns.
        """
        current = stage(rows, f"load-{table}")
        names = [c for c in current.columns if c not in ORDER_COLUMNS]
        repeats = current.groupBy(*names).agg((F.count(F.lit(1)) - 1).alias("n")).agg(F.sum("n")).first()[0] or 0
        report = UnkeyedReport(table, repeats, first_duplicates(current).collect() if repeats else [])
        held = current.count()
        for column, allowed in filters:
            if column not in names:
                continue
            current = fk_filter(current, column, allowed, allowed.columns[0])
            left = current.count()
            report.dropped[column] = report.dropped.get(column, 0) + held - left
            held = left
        self.create_database()
        self.overwrite(table, current.select(*[F.col(f"`{c}`") for c in names]))
        log.warning("%s: %d repeated rows kept, first %s; rows dropped per filter %s", table, repeats,
                    report.first_repeats, report.dropped)
        return report

    # ---------------------------------------------------------------- inspection

    def row_counts(self) -> DataFrame:
        """Every user table of the database with its row count, zero included."""
        frames = [self.read(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                  for t in self.table_names()]
        if not frames:
            return self.spark.createDataFrame([], "table_name string, row_count bigint")
        return reduce(lambda a, b: a.unionByName(b), frames).orderBy("table_name")

    def preview(self, rows: int = 5) -> DataFrame:
        """The first ``rows`` rows of each of the seven tables in primary-key order, NULLs last.

        Each table's rows come from a distributed top-k; only those few rows are numbered.
        """
        frames = []
        for spec in TABLES:
            order = [F.col(k).asc_nulls_last() for k in spec.key]
            top = self.read(spec.name).orderBy(*order).limit(rows)
            frames.append(top.select(
                F.lit(spec.name).alias("table_name"),
                F.row_number().over(Window.partitionBy(F.lit(spec.name)).orderBy(*order)).cast("int").alias("row_no"),
                null_safe_key(spec.key).alias("row_key"),
                F.to_json(F.struct(*[F.col(c) for c, _ in spec.all_columns]), {"ignoreNullFields": "false"}).alias("row_json"),
            ))
        return reduce(lambda a, b: a.unionByName(b), frames)

    # ---------------------------------------------------------------- cascade

    def cascade_delete(self, table: str, keys: DataFrame) -> DataFrame:
        """Delete the rows of ``table`` whose key is in ``keys``, and their dependants, transitively.

        ``keys`` holds the parent's key columns. Each affected table's removed
        keys are computed from the rows removed from its parents; all tables
        then change at once.
        Returns rows removed per table, zero included.
        """
        spec = TABLE_BY_NAME[table]
        removed: dict[str, DataFrame] = {}
        remaining: dict[str, DataFrame] = {}
        counts: dict[str, int] = {t.name: 0 for t in TABLES}
        cond_keys = keys.select(*spec.key).distinct()
        affected = [table] + descendants_of(table)
        for name in affected:
            tspec = TABLE_BY_NAME[name]
            current = self.read(name)
            marks = []
            if name == table:
                marks.append(current.join(cond_keys, [current[k].eqNullSafe(cond_keys[k]) for k in spec.key],
                                          "left_semi"))
            for fk in tspec.foreign_keys:
                if fk.parent in removed:
                    gone = removed[fk.parent].select(F.col(fk.parent_column).alias("_gone")).distinct()
                    marks.append(current.join(gone, current[fk.column] == gone["_gone"], "left_semi"))
            if not marks:
                continue
            doomed = stage(reduce(lambda a, b: a.union(b), marks).distinct(), f"removed-{name}")
            same_key = [current[k].eqNullSafe(doomed[k]) for k in tspec.key]
            counts[name] = doomed.count()
            removed[name] = doomed
            if counts[name]:
                remaining[name] = current.join(doomed, same_key, "left_anti")
        self.replace_all(remaining)
        rows = [(t.name, counts[t.name]) for t in TABLES]
        return self.spark.createDataFrame(rows, "table_name string, rows_removed bigint")

    # ---------------------------------------------------------------- quarantine

    def load_passing(self, extracts: dict[str, DataFrame | PurchaseOrders], load_time: dt.datetime | None = None) -> DataFrame:
        """Load every extract row that passes, parents first; set the others aside with reasons.

        Reasons: 'duplicate' (after the first of its key), 'orphan' (a kept
        shipment whose order is not a loaded PO), and each rule it breaks,
        foreign keys judged against the parents' loaded rows. ``set_aside`` gives
        the other rows whole; those of ``PurchaseOrders`` that follow the first of
        their id are stored as orders and results, and paired when read. Tables without an extract are left alone; a table's
        parents must be among the extracts. Returns one row per row set aside.
        """
        load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.create_tables()
        loaded: dict[str, DataFrame] = {}

        def mark(spec: TableSpec) -> tuple[DataFrame, DataFrame | None]:
            given = extracts[TABLE_EXTRACT[spec.name]]
            extract = apply_defaults(rows_to_load(given), spec)
            orders = loaded.get(spec.orphan_filter.parent) if spec.orphan_filter is not None else None
            staged = apply_defaults(staged_rows(extract, spec, orders), spec, load_time)
            parents = {fk.parent: loaded[fk.parent] for fk in spec.foreign_keys
                       if fk.parent in loaded and (spec.orphan_filter is None or fk != spec.orphan_filter)}
            later = None
            if isinstance(given, PurchaseOrders):
                stamps = {c: F.lit(load_time).cast("timestamp") for c in AUDIT_COLUMNS}
                later = PurchaseOrders(given.orders.withColumns(stamps), given.results).stored()
            elif FIRST in extract.columns:
                # Rows that come marked may be far more than the first ones; they go aside without being staged.
                later = staged.where(~F.col(FIRST)).withColumn("reasons", F.array(F.lit("duplicate")))
                staged = staged.where(FIRST)
            flagged = flag_rules(staged, spec, parents, ("foreign_key", "not_null", "check"))
            reasons = (F.when(~F.col("_first"), F.array(F.lit("duplicate")))
                       .when(F.col("_orphan"), F.array(F.lit("orphan")))
                       .otherwise(F.array_sort(F.array_distinct(F.col(FAILED)))))
            # The passing and the other rows are both read from here, so they are staged once.
            return stage(flagged.withColumn("reasons", reasons).drop(FIRST, "_orphan", FAILED), f"marked-{spec.name}"), later

        def others(rows: DataFrame, later: DataFrame | None) -> DataFrame:
            aside = rows.where(F.size("reasons") > 0).drop(*ORDER_COLUMNS)
            if later is None:
                return aside
            return aside.unionByName(later if SIDE in later.columns else later.select(aside.columns), allowMissingColumns=True)

        # Tables whose parents are all loaded go together, level by level.
        out = []
        pending = [t for t in TABLES if TABLE_EXTRACT[t.name] in extracts]
        while pending:
            ready = [t for t in pending if all(fk.parent in loaded for fk in t.foreign_keys)]
            marked = dict(zip([t.name for t in ready], run_together([lambda t=t: mark(t) for t in ready])))
            self.replace_all({name: rows.where(F.size("reasons") == 0) for name, (rows, _) in marked.items()}
                             | {ASIDE + name: others(*rows) for name, rows in marked.items()})
            for t in ready:
                loaded[t.name] = self.read(t.name)
                out.append(self.set_aside(t.name).select(
                    F.lit(t.name).alias("table_name"), null_safe_key(t.key).alias("row_key"), "reasons"))
            pending = [t for t in pending if t not in ready]
        return reduce(lambda a, b: a.unionByName(b), out)


def build_from_csv(wh: Warehouse, folder: str) -> DataFrame:
    """Load the CSV extracts under ``folder``, set bad rows aside, and account for every row read.

    One row per table: rows read, duplicates, orphans, rejected rows and rows held.
    """
    folders = current_extracts(wh.spark, folder)
    extracts = {TABLE_EXTRACT[t.name]: read_extract(wh.spark, folders(TABLE_EXTRACT[t.name]), "csv", t.columns, MISSING_VALUES)
                for t in TABLES}
    aside = wh.load_passing(extracts)
    read = reduce(lambda a, b: a.unionByName(b), [
        extracts[TABLE_EXTRACT[t.name]].agg(F.lit(t.name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"))
        for t in TABLES])
    duplicate, orphan = F.array_contains("reasons", "duplicate"), F.array_contains("reasons", "orphan")
    causes = aside.groupBy("table_name").agg(
        F.count_if(duplicate).alias("duplicates"), F.count_if(orphan).alias("orphans"),
        F.count_if(~duplicate & ~orphan).alias("rejected"))
    return (read.join(causes, "table_name", "left").join(wh.row_counts(), "table_name")
            .fillna(0, ["duplicates", "orphans", "rejected"])
            .select("table_name", "rows_read", "duplicates", "orphans", "rejected", "row_count"))


def reload_from_stored(wh: Warehouse, table: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Reload ``table`` from the rows it holds and report rows per table before and after.

    The stored rows are staged as Parquet first, since the load replaces
    the table they come from. Every dependant table is emptied by the
    cascade, even though the same keys return.
    """
    before = {r["table_name"]: r["row_count"] for r in wh.row_counts().collect()}
    spec = TABLE_BY_NAME[table]
    rows = (wh.read(table).select(*spec.column_names)
            .withColumn("_ord", F.monotonically_increasing_id())
            .withColumn("_sub", F.lit(0).cast("bigint")))
    rows = stage(rows, f"reload-{table}")
    wh.load(table, rows, load_time)
    after = {r["table_name"]: r["row_count"] for r in wh.row_counts().collect()}
    report = [(t.name, int(before.get(t.name, 0)), int(after.get(t.name, 0))) for t in TABLES]
    return wh.spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint")


def csv_roundtrip(spark: SparkSession, extracts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each extract as headered CSV, read it back by header name and compare.

    One row per extract: rows written, rows read, and rows present on one
    side only (as multisets), which is 0 when nothing was lost.
    """
    from chainyard.sources.csv import read_csv, write_csv

    frames = []
    for name, df in extracts.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, df.schema)
        cols = [F.col(f"`{c}`") for c in df.columns]
        tagged = df.select(*cols, F.lit(1).alias("_w"), F.lit(0).alias("_r")).unionByName(
            back.select(*cols, F.lit(0).alias("_w"), F.lit(1).alias("_r")))
        per_value = tagged.groupBy(*cols).agg(F.sum("_w").alias("_w"), F.sum("_r").alias("_r"))
        frames.append(per_value.agg(
            F.lit(name).alias("extract"),
            F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("rows_written"),
            F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.coalesce(F.sum(F.abs(F.col("_w") - F.col("_r"))), F.lit(0)).cast("bigint").alias("mismatched_rows"),
        ))
    return reduce(lambda a, b: a.unionByName(b), frames)
