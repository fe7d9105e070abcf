"""Exact deduplication by merging sorted digest runs up a tree.

Every input partition is one run of text digests. In each round, groups of
neighbouring runs exchange their entries and merge into one sorted run; a merge
keeps one identifier per digest and adds up the rows behind it. One round with a
fan-in of 16 does the work of four binary exchanges. The number of rounds follows
from the number of runs, and the last leaves one run, spread over all tasks, with
a single entry per distinct text. Texts never move, only digests, and a text that
fills a third of the corpus is one entry per run from the first merge on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.llm.texts import unused_name
from chainyard.sources.feeds import read_table
from chainyard.sources.staging import stage

FAN_IN = 16


def digest_entries(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One entry per row: id, digest of the whole text (NULL as empty), a second check and its run.

    ``same`` holds what two rows must share to count as equal: the SHA-256
    digest, the length in bytes and an independent 64-bit hash.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(
        F.col(key).alias("id"),
        F.struct(F.sha2(whole, 256).alias("digest"), F.octet_length(whole).alias("bytes"),
                 F.xxhash64(whole).alias("check")).alias("same"),
        F.spark_partition_id().alias("run"),
    )


def merge_rounds(runs: int, fan_in: int = FAN_IN) -> int:
    """Rounds that merge ``runs`` runs into one, ``fan_in`` at a time; at least one, as a run may repeat a digest."""
    rounds = 1
    while fan_in ** rounds < runs:
        rounds += 1
    return rounds


def merge_runs(entries: DataFrame, runs: int, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """Merge runs numbered from 0 to ``runs`` - 1, ``fan_in`` neighbours at a time: ``same, keep_id, group_size``.

    The identifier is held in a struct, over which Spark aggregates by sorting
    and not by hashing: each task sorts its run by digest and reduces equal
    neighbours before the exchange, and again what it receives. Sorting spills,
    so a run may be larger than memory.
    """
    best, known = {"smallest": (F.min, F.col("id").isNull()), "largest": (F.max, F.col("id").isNotNull())}[keep]
    merged = entries.select("same", "run", F.struct(known.alias("known"), "id").alias("kept"),
                            F.lit(1).cast("long").alias("group_size"))
    for _ in range(merge_rounds(runs, fan_in)):
        merged = merged.groupBy("same", F.floor(F.col("run") / fan_in).alias("run")).agg(
            best("kept").alias("kept"), F.sum("group_size").alias("group_size"))
    return merged.select("same", F.col("kept.id").alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest",
                     fan_in: int = FAN_IN) -> DataFrame:
    """Mark which row stays of every set of equal texts.

    Returns one row per input row: ``key``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Texts are equal when identical after no
    change; NULL and empty texts are equal. Among equal texts the smallest (or
    largest) id stays; a NULL id stays only when the whole group has none. Rows
    that repeat an id and its text count in ``group_size`` and are marked alike.

    The digests are stored once, so every text is read and hashed once.
    """
    entries = stage(digest_entries(docs, key, text), "digests")
    runs = (entries.agg(F.max("run")).first()[0] or 0) + 1
    groups = merge_runs(entries, runs, keep, fan_in)
    joined = entries.join(groups.withColumnRenamed("same", "group"), F.col("same") == F.col("group"))
    return joined.select(F.col("id").alias(key), "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.col("same.digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          keep: str = "largest") -> DataFrame:
    """One row of every set of equal texts, with all its columns.

    Of rows that repeat both id and text, any one stays.
    """
    digest = F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256)
    kept = stage(exact_duplicates(docs.select(key, text), key, text, keep).where("kept")
                 .groupBy(F.struct(F.col(key).alias("id"), F.col("text_sha256").alias("digest")).alias("row"))
                 .agg(F.count(F.lit(1)).alias("n")), "kept-rows")
    own = F.struct(F.col(key).alias("id"), digest.alias("digest"))

    def rows_of(chosen: DataFrame) -> DataFrame:
        name = unused_name("kept_row", docs)
        return docs.join(chosen.select(F.col("row").alias(name)), own == F.col(name), "left_semi")

    # Few rows repeat both id and text; only those are compared once more.
    repeated = stage(kept.where("n > 1"), "repeated-rows")
    once = rows_of(kept.where("n = 1"))
    if repeated.isEmpty():
        return once
    name = unused_name("row", docs)
    return once.unionByName(rows_of(repeated).withColumn(name, own).dropDuplicates([name]).drop(name))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays; the largest doc_id wins."""
    return exact_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep="largest")
