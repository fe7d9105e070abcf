"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before kept and returns documents
again; the last returns the pieces of documents with their place in a sequence.
Stages pass Parquet tables, so a failed stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.llm.exact_dedup import drop_exact_duplicates
from chainyard.llm.near_dedup import drop_near_duplicates
from chainyard.llm.packing import pack_documents
from chainyard.llm.pii import sanitise
from chainyard.llm.quality import fit_quality, keep_good
from chainyard.session import work_dir
from chainyard.sources.feeds import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled documents given."""
    return keep_good(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of every set of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    return drop_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by labels; lengths are counted anew."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; every stage is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
