"""Staging intermediate rows as Parquet in the shared work folder.

A staged frame is computed once, written under the session's work root (a
folder beside ``spark.checkpoint.dir``, so every executor sees it and a lost
executor does not send the job back to the source), and read back with its
schema. Later readers prune columns: a foreign-key check reads only keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainyard.session import work_dir


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder and return the rows read back from it."""
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
