"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a row's hash to a shard. It starts at the
depth where an average shard fits the byte limit; only shards over the limit
are split on further bits, until each fits. The directory grows with the number
of shards, not of rows, and adding rows later splits single shards instead of
moving all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.llm.texts import unused_name
from chainyard.session import work_dir
from chainyard.sources.feeds import read_table
from chainyard.sources.staging import stage

SHARD_BYTES = 64 << 20
#: Bits tried in one pass over the sizes.
STEP = 8
HASH_BITS = 64


def _prefix(bits, depth):
    """The first ``depth`` bits of a binary string column."""
    return F.substring(bits, 1, depth)


def hash_bits(*columns: str):
    """64 hash bits of the columns, as a string of 0 and 1."""
    return F.lpad(F.bin(F.xxhash64(*[F.col(c) for c in columns])), HASH_BITS, "0")


def build_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """Shards as ``prefix, bytes`` from rows of ``bits`` and ``bytes``.

    No prefix is the start of another. A shard stays over ``limit`` only when
    all its rows have the same hash, as a single long document does.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))))
    shards, left = None, sizes
    while True:
        deepest = min(HASH_BITS, depth + STEP)
        fine = left.groupBy(_prefix(F.col("bits"), deepest).alias("fine")).agg(
            F.sum("bytes").alias("bytes"), F.min("bits").alias("low"), F.max("bits").alias("high"))
        levels = F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth")
        tried = (fine.select("*", levels).groupBy("depth", F.expr("substring(fine, 1, depth)").alias("prefix"))
                 .agg(F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high")))
        fits = (F.col("bytes") <= limit) | (F.col("low") == F.col("high"))
        parents = tried.where(~fits).select(
            (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        split = tried.withColumn("parent", F.expr("substring(prefix, 1, depth - 1)")).join(
            parents, ["depth", "parent"], "left_semi")
        found = (tried.where(F.col("depth") == depth).unionByName(split.select(tried.columns))
                 .where(fits).select("prefix", "bytes").checkpoint())
        shards = found if shards is None else shards.unionByName(found)
        over = tried.where((F.col("depth") == deepest) & ~fits).select(F.col("prefix").alias("_over")).checkpoint()
        if deepest == HASH_BITS or over.isEmpty():
            return shards
        left = left.join(over, _prefix(F.col("bits"), deepest) == F.col("_over"), "left_semi")
        depth = deepest + 1


def assign_shards(df: DataFrame, key: list[str], text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """``df`` with ``shard`` (its hash prefix after the letter b) and ``shard_bytes``.

    Bytes are those of ``text`` in UTF-8; NULL and empty texts count 0. Rows
    equal in all ``key`` columns cannot be told apart by a hash: they share a
    shard, which alone may then exceed the limit. NULL keys hash like any value.
    Input columns named ``shard`` or ``shard_bytes`` are replaced.
    """
    from chainyard.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    df = df.drop("shard", "shard_bytes")
    bits = hash_bits(*key)
    shards = build_directory(df.select(bits.alias("bits"),
                                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes")), limit)
    # Spark knows the size of a written table, so it can join a small directory without shuffling the texts.
    shards = stage(shards, "shard-directory")
    least = shards.agg(F.min(F.length("prefix"))).first()[0] or 0
    # All shards share the directory's first bits; those that were split further are told apart by the rest.
    own, prefix = unused_name("hash_bits", df), unused_name("prefix", df)
    shards = shards.select(F.col("prefix").alias(prefix), F.concat(F.lit("b"), "prefix").alias("shard"), F.col("bytes").alias("shard_bytes"))
    return df.withColumn(own, bits).join(shards, (_prefix(F.col(own), least) == _prefix(F.col(prefix), least))
                                         & F.col(own).startswith(F.col(prefix))).drop(own, prefix)


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows that carry ``shard`` to one folder per shard, as many tasks as shards."""
    shards = df.select("shard").distinct().count()
    df.repartition(max(shards, 1), "shard").write.mode("errorifexists").partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write all documents in shards of at most ``limit`` text bytes; each document with its shard, from the files."""
    docs = read_table(spark, data_dir, "documents")
    path = work_dir(spark, "shards")
    write_shards(assign_shards(docs, ["doc_id"], limit=limit), path)
    written = spark.read.schema(f"doc_id bigint, text string, shard_bytes bigint, shard string").parquet(path)
    return written.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
                          "shard_bytes")
