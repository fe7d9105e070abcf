"""Every job that has an SQL statement of its result returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from chainyard import jobs
from chainyard.plans.oracle import available, load_sql
from tests.frames import duck, duck_rows, same_rows, spark_rows

ORDERED = {"product_dimension", "warehouse_dimension"}


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    ours = spark_rows(getattr(jobs, name)(spark, data_dir))
    theirs = duck_rows(duck(data_dir), load_sql(name))
    ok, detail = same_rows(ours, theirs)
    assert ok, (name, detail)
    if name in ORDERED:
        assert ours == theirs
