"""The corpus pipeline from documents to sequences, and inputs whose columns clash with the operators' own.

All texts, addresses and labels are made up for the tests.
"""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from chainyard.llm.exact_dedup import drop_exact_duplicates
from chainyard.llm.near_dedup import drop_near_duplicates
from chainyard.llm.pii import sanitise
from chainyard.llm.quality import fit_quality, keep_good
from chainyard.llm.sharding import assign_shards
from tests.llm.test_operators import prose

CLASHING = ["prefix", "hash_bits", "label", "_id", "_hash", "_spans", "found", "_kept_id", "kept_id", "_row", "row", "kept_row", "_bits",
            "bits", "id", "digest", "n", "Row"]


def test_clashing_columns_are_kept(spark):
    rows = [(i, prose(i // 2, 60) + " a@mail.example.com") for i in range(40)] + [(3, prose(1, 60) + " a@mail.example.com"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").select(
        "*", *[F.lit(c).alias(c) for c in CLASHING if c != "Row"])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    for kept in (assign_shards(docs, ["doc_id"], limit=3000), drop_exact_duplicates(docs), drop_near_duplicates(docs), sanitise(docs),
                 keep_good(docs, fit_quality(docs, labels))):
        assert kept.columns[:len(docs.columns)] == docs.columns
        assert all(r[c] == c for r in kept.collect() for c in CLASHING if c != "Row")
    assert drop_exact_duplicates(docs).count() == 21 and sanitise(docs).count() == 42


def test_all_stages(spark, scratch):
    good = [(i, prose(i, 80)) for i in range(300)]
    bad = [(i, "!! ".join(prose(i, 80).upper().split())) for i in range(300, 600)]
    near = " ".join([*good[7][1].split()[:-1], "other"])
    odd = [(600, good[5][1]), (601, near), (602, None), (603, ""), (604, good[9][1] + " write to b@mail.example.com")]
    docs = [(i, t, "en", "web", None if t is None else len(t)) for i, t in good + bad + odd]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    frame.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(600)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    left = {r["doc_id"] for r in pieces}
    assert not left & set(range(300, 600)) and len({5, 600} & left) == len({7, 601} & left) == 1
    assert set(range(300)) - {5, 7, 9} - left == set() and len({9, 604} & left) == 1
    full = {}
    for r in pieces:
        full.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in full.values():
        places.sort()
        assert all(at == sum(n for _, n in places[:i]) for i, (at, _) in enumerate(places)) and sum(n for _, n in places) <= 1024


def test_stages_over_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
