"""Validation of the seven load candidates, without writing anything.

The candidates of a table are its extract's rows as the load leaves them
before validation: first row per key in feed order, dates cut, and for
shipments the orphans of the kept purchase orders dropped. Tables that others
refer to are stored once per query; the rest are lazy plans over their extracts.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from chainyard.operators.columns import null_safe_key
from chainyard.operators.dedup import first_duplicates
from chainyard.operators.quality import FAILED, apply_defaults, explode_violations, flag_rules, staged_rows
from chainyard.plans.extracts import PurchaseOrders, rows_passed_over, rows_to_load
from chainyard.schema import TABLE_EXTRACT, TABLES, TableSpec
from chainyard.session import run_together
from chainyard.sources.staging import stage
from chainyard.sources.feeds import FIRST, ORDER, SUB_ORDER


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@dataclass
class Candidates:
    """What the loads would keep of every extract, before any rule is applied.

    ``marked`` holds lazy rows with ``_first`` and ``_orphan`` of the tables
    that nothing else needs; ``kept`` the stored rows of parents; ``seen`` how
    many rows each parent's extract had and how many of them repeat a key.
    """

    marked: dict[str, DataFrame]
    kept: dict[str, DataFrame]
    seen: dict[str, dict[str, int]]

    def of(self, name: str) -> DataFrame:
        return self.kept[name] if name in self.kept else candidates_of(self.marked[name])


def load_candidates(extracts: dict[str, DataFrame | PurchaseOrders], foreign_keys: bool = True) -> Candidates:
    """Mark every extract's rows for its load, deriving each extract once.

    A parent's kept rows serve twice: its own rules are checked on them, and
    its children's keys are looked up in them. They are written once to the
    shared work folder, and the rows dropped on the way are counted by the
    same job. Without ``foreign_keys`` only the orphan filter's parent is
    stored. Shipment orphans are judged against the po_id values the
    purchase-order load keeps, whether or not that load would pass its checks.
    Of ``PurchaseOrders`` only the first row of each id is made and counted.
    """
    parents = {t.orphan_filter.parent for t in TABLES if t.orphan_filter is not None}
    if foreign_keys:
        parents |= {fk.parent for t in TABLES for fk in t.foreign_keys}
    own = {t.name: apply_defaults(rows_to_load(extracts[TABLE_EXTRACT[t.name]]), t) for t in TABLES}
    specs = {t.name: t for t in TABLES}

    def keep(name: str) -> tuple[DataFrame, dict[str, int]]:
        seen = Observation(f"read-{name}")
        rows = staged_rows(own[name], specs[name]).observe(
            seen, F.count(F.lit(1)).alias("rows_read"), F.count_if(~F.col("_first")).alias("duplicates_dropped"))
        return stage(candidates_of(rows), f"kept-{name}"), seen.get

    names = sorted(parents)
    stored = dict(zip(names, run_together([lambda n=n: keep(n) for n in names])))
    kept = {n: rows for n, (rows, _) in stored.items()}
    marked = {t.name: staged_rows(own[t.name], t, kept[t.orphan_filter.parent] if t.orphan_filter is not None else None)
              for t in TABLES if t.name not in kept}
    return Candidates(marked, kept, {n: counts for n, (_, counts) in stored.items()})


def candidates_of(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("_first") & ~F.col("_orphan"))


def flagged_candidates(extracts: dict[str, DataFrame | PurchaseOrders],
                       families=("primary_key", "foreign_key", "not_null", "check")) -> dict[str, DataFrame]:
    """Candidates of every table with ``_failed``; foreign keys judged against parent candidates."""
    loads = load_candidates(extracts, "foreign_key" in families)
    return {spec.name: flag_rules(loads.of(spec.name), spec, loads.kept, families, first_per_key=True)
            for spec in TABLES}


def violations(extracts: dict[str, DataFrame | PurchaseOrders], families: tuple[str, ...]) -> DataFrame:
    """One row per candidate row and broken rule of the given families."""
    flagged = flagged_candidates(extracts, families)
    return _union([explode_violations(flagged[spec.name], spec) for spec in TABLES])


def key_violations(extracts: dict[str, DataFrame | PurchaseOrders]) -> DataFrame:
    return violations(extracts, ("primary_key", "foreign_key"))


def not_null_violations(extracts: dict[str, DataFrame | PurchaseOrders]) -> DataFrame:
    return violations(extracts, ("not_null",))


def check_violations(extracts: dict[str, DataFrame | PurchaseOrders]) -> DataFrame:
    return violations(extracts, ("check",))


def validate_extracts(extracts: dict[str, DataFrame | PurchaseOrders]) -> DataFrame:
    """Count of breaking rows per (table, rule); empty when all seven loads would pass."""
    all_rules = violations(extracts, ("primary_key", "foreign_key", "not_null", "check"))
    return all_rules.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def load_audit(extracts: dict[str, DataFrame | PurchaseOrders]) -> DataFrame:
    """Dry run of the seven loads: rows read, duplicates, orphans, loadable and invalid rows.

    Foreign keys are judged against the parents' loadable rows, as if their
    loads succeeded. rows_read = duplicates_dropped + orphans_dropped + rows_loadable.
    """
    loads = load_candidates(extracts)
    rows = []
    for spec in TABLES:
        seen = loads.seen.get(spec.name)
        more = rows_passed_over(extracts[TABLE_EXTRACT[spec.name]])
        rows_of = loads.kept if spec.name in loads.kept else loads.marked
        flagged = flag_rules(rows_of[spec.name], spec, loads.kept, ("foreign_key", "not_null", "check"))
        loadable = F.col("_first") & ~F.col("_orphan")
        rows.append(flagged.agg(
            F.lit(spec.name).alias("table_name"),
            (F.lit(seen["rows_read"] + more) if seen else F.count(F.lit(1))).cast("long").alias("rows_read"),
            (F.lit(seen["duplicates_dropped"] + more) if seen else F.count_if(~F.col("_first"))).cast("long").alias("duplicates_dropped"),
            F.count_if(F.col("_orphan")).alias("orphans_dropped"),
            F.count_if(loadable).alias("rows_loadable"),
            F.count_if(loadable & (F.size(FAILED) > 0)).alias("rows_invalid"),
        ))
    return _union(rows)


def duplicate_report(extracts: dict[str, DataFrame]) -> DataFrame:
    """Per extract, every key value held by two or more rows, with the rows the load drops."""
    frames = []
    for spec in TABLES:
        ext = extracts[TABLE_EXTRACT[spec.name]]
        frames.append(
            ext.groupBy(*spec.key).agg((F.count(F.lit(1)) - 1).alias("extra_rows"))
            .filter("extra_rows > 0")
            .select(F.lit(spec.name).alias("table_name"), null_safe_key(spec.key).alias("row_key"), "extra_rows")
        )
    return _union(frames)


def dropped_duplicates(extracts: dict[str, DataFrame | PurchaseOrders], rows: int = 5) -> DataFrame:
    """The first ``rows`` rows of each extract that its load drops as repeats of a key, whole, in extract order."""
    frames = []
    for spec in TABLES:
        extract = extracts[TABLE_EXTRACT[spec.name]]
        top = first_duplicates(extract.beginning(rows) if isinstance(extract, PurchaseOrders) else extract, spec.key, rows=rows)
        columns = [F.col(c) for c in top.columns if c not in (ORDER, SUB_ORDER)]
        number = F.row_number().over(Window.partitionBy(F.lit(spec.name)).orderBy(ORDER, SUB_ORDER))
        frames.append(top.select(
            F.lit(spec.name).alias("table_name"), number.cast("int").alias("sample_no"),
            null_safe_key(spec.key).alias("row_key"),
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row_json")))
    return _union(frames)


def _collisions(ext: DataFrame, spec: TableSpec, distinct: bool) -> DataFrame:
    cols = [c for c in ext.columns if c not in (ORDER, SUB_ORDER, FIRST)]
    others = [c for c in cols if c not in spec.key]
    variants = ext.select(*cols) if distinct else ext.select(*cols).distinct()
    # A column differs when its values are not all equal, NULL differing from any
    # value: its non-NULL values have different min and max, or NULL and
    # non-NULL values both occur. Plain min/max/count keep it one aggregate.
    aggs = [F.count(F.lit(1)).alias("variants")]
    for c in others:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
    grouped = variants.groupBy(*spec.key).agg(*aggs).filter("variants > 1")

    def differs(c: str):
        mixed = (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("variants"))
        return mixed | (F.col(f"_lo_{c}") != F.col(f"_hi_{c}"))

    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(others)]))
    return grouped.select(
        F.lit(spec.name).alias("table_name"), null_safe_key(spec.key).alias("row_key"),
        F.col("variants").cast("bigint"), differing.alias("differing_columns"),
    )


def key_collisions(extracts: dict[str, DataFrame], distinct: Collection[str] = ()) -> DataFrame:
    """Key values carrying two or more distinct rows, with the columns that disagree.

    ``distinct`` names extracts known to hold no row twice; their rows are not shuffled to find repeats.
    """
    return _union([_collisions(extracts[TABLE_EXTRACT[spec.name]], spec, TABLE_EXTRACT[spec.name] in distinct) for spec in TABLES])


def shipment_orphans(extracts: dict[str, DataFrame | PurchaseOrders]) -> DataFrame:
    """Kept shipment rows whose order is not a po_id the purchase-order load keeps."""
    return load_candidates(extracts, foreign_keys=False).marked["shipment"].filter("_orphan").select("shipment_id", "order_id", F.col(ORDER).alias("feed_row"))


def approx_key_cardinality(extracts: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct primary keys per extract (NULL as one value), with exact row counts."""
    frames = []
    for spec in TABLES:
        ext = extracts[TABLE_EXTRACT[spec.name]]
        key = F.struct(*[F.col(k) for k in spec.key])
        frames.append(ext.agg(
            F.lit(spec.name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(key, rsd).cast("double").alias("approx_keys"),
        ))
    return _union(frames)
