"""A warehouse filled by the quarantining load passes every rule, and no row goes missing."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from chainyard.operators.quality import FAILED, flag_rules
from chainyard.plans.extracts import build_extracts
from chainyard.plans.warehouse import Warehouse
from chainyard.schema import TABLE_EXTRACT, TABLES


def test_loaded_tables_pass_every_rule(spark, odd_dir, tmp_path):
    aug = spark.read.parquet(f"{odd_dir}/aug_feed.parquet")
    pos = spark.read.parquet(f"{odd_dir}/po_feed.parquet")
    extracts = build_extracts(aug, pos)
    wh = Warehouse(spark, database=f"i_{uuid.uuid4().hex[:8]}", location=str(tmp_path / "db"))
    quarantined = wh.load_passing(extracts).cache()
    stored = {spec.name: wh.read(spec.name) for spec in TABLES}
    for spec in TABLES:
        flagged = flag_rules(stored[spec.name].withColumn("_ord", F.lit(0)), spec, stored)
        assert flagged.filter(F.size(FAILED) > 0).count() == 0, spec.name
        loaded = stored[spec.name].count()
        set_aside = quarantined.filter(F.col("table_name") == spec.name).count()
        assert loaded + set_aside == extracts[TABLE_EXTRACT[spec.name]].count(), spec.name
