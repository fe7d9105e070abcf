"""The augmented feed as a stream, and sinks that survive restarts.

The source is a folder of Parquet files with the feed's schema; new files
are picked up in arrival order, ``max_files_per_trigger`` at a time. Every
stream keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off.

``ChangelogTable`` is the sink for keyed results (first row, latest row,
running totals): each micro-batch's changed rows are written as their own
partition ``_batch=<id>``, overwritten if the batch is replayed after a
failure, so a key's current value is its row in the highest batch. Writing
only changes keeps each batch's cost proportional to the batch. A
compaction writes the whole current state as one base partition; readers
then skip every batch before the latest base (partition pruning), so a
read costs the state plus the batches since, not the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainyard.sources.feeds import AUG_FEED_SCHEMA

BATCH = "_batch"
BASE = "_base"


def feed_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                max_files_per_trigger: int | None = None, schema=AUG_FEED_SCHEMA) -> DataFrame:
    """Stream the feed files of ``folder`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class ChangelogTable:
    """A keyed table kept as a log of per-batch changes, idempotent per batch."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.key = list(key)

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        (changes.withColumn(BASE, F.lit(False)).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path))

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def _since_last_base(self, log: DataFrame) -> DataFrame:
        # The latest base is found from the base partitions alone; older
        # batches are then pruned by the partition filter.
        last_base = log.filter(F.col(BASE)).agg(F.max(BATCH)).first()[0]
        return log if last_base is None else log.filter(F.col(BATCH) >= F.lit(last_base))

    def _latest(self, log: DataFrame) -> DataFrame:
        value_cols = [c for c in log.columns if c not in self.key and c not in (BATCH, BASE)]
        latest = log.groupBy(*self.key).agg(
            F.max(F.struct(F.col(BATCH), F.col(BASE).cast("int").alias("_b"),
                           *[F.col(c) for c in value_cols])).alias("_v"))
        return latest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])

    def current(self, schema: str) -> DataFrame:
        """Each key's row from its latest batch (one aggregate, combined map-side)."""
        log = self.log()
        if log is None:
            return self.spark.createDataFrame([], schema)
        return self._latest(self._since_last_base(log))

    def compact(self, batch_id: int) -> None:
        """Replace batch ``batch_id``'s partition by the whole state after it, marked as a base.

        The state already includes that batch's changes, so nothing is lost;
        if the batch is later replayed, its partition holds its changes
        again and readers fall back to the previous base. The state is
        staged first, so the write never reads the partition it replaces.
        Nothing is deleted.
        """
        from chainyard.sources.staging import stage

        log = self.log()
        if log is None:
            return
        state = stage(self._latest(self._since_last_base(log.filter(F.col(BATCH) <= F.lit(batch_id)))),
                      "changelog-base")
        base = state.withColumn(BASE, F.lit(True)).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        base.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.path)
