"""Ranked search turned around: the documents stream past an index of the queries.

A set of items (benchmark questions, say) is small and the corpus is not. So the
inverted index holds the items' terms and goes to every task; each document's
term counts run through it once, and every item keeps a bounded heap of its best
documents. The heaps of all tasks are merged at the end. No index of the corpus
is built and no document text is moved.

A term's weight and a document's length factor need counts over the whole corpus,
so the term counts are taken and stored in a first pass and scored in a second.
All scores are 64-bit integers: they do not depend on the order of summation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainyard.llm.texts import ranges, releasing, text_slices
from chainyard.sources.feeds import read_table
from chainyard.sources.staging import stage

#: Items are searched in blocks of about so many bytes of text, which bounds the index that a task holds.
BLOCK_BYTES = 8 << 20
#: Scores worked out at a time, and index entries visited for them.
CELLS, VISITS = 1 << 18, 1 << 21
#: Stands for a NULL document key, which sorts first.
NULL_KEY = np.iinfo(np.int64).min

# Bytes that part terms become spaces and A-Z lower case; every byte of a character beyond ASCII belongs to a term.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class _TermNumbers(dict):
    def __missing__(self, term: bytes) -> int:
        return -1


class ItemIndex:
    """Inverted index of a block of items: for each term the items that hold it, and how often."""

    def __init__(self, texts: list[str | None]):
        self.items = len(texts)
        self.numbers = _TermNumbers()
        entries = [(self.numbers.setdefault(term, len(self.numbers)), item)
                   for item, text in enumerate(texts) for term in terms_of(text)]
        pairs, self.repeats = np.unique(np.array(entries, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        self.item = pairs[:, 1]
        self.lengths = np.bincount(pairs[:, 0], minlength=len(self.numbers))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms per text; then, for terms of the index only, entries per text, their terms and their counts."""
        sizes, found = np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts):
            terms = terms_of(text)
            sizes[i] = len(terms)
            numbers = np.fromiter(map(self.numbers.__getitem__, terms), np.int64, len(terms))
            found.append(numbers[numbers >= 0] + i * len(self.numbers))
        entries, counts = np.unique(np.concatenate(found), return_counts=True)
        text, term = np.divmod(entries, max(len(self.numbers), 1))
        return sizes, np.bincount(text, minlength=len(texts)), term, counts


class Best:
    """The ``most`` best documents of each item: highest score first, equal scores by ascending id."""

    def __init__(self, items: int, most: int):
        self.items, self.most = items, most
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(items, np.int64)

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in a row of scores per document, one column per item."""
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item, doc = np.concatenate([self.item, item]), np.concatenate([self.doc, docs[row]])
        score = np.concatenate([self.score, scores[row, item[len(self.item):]]])
        order = np.lexsort((doc, -score, item))
        held = np.bincount(item, minlength=self.items)
        rank = np.arange(len(order)) - np.repeat(np.cumsum(held) - held, held)
        self.item, self.doc, self.score = (x[order][rank < self.most] for x in (item, doc, score))
        full = order[rank == self.most - 1]
        self.least[item[full]] = score[full]


def _runs(work: np.ndarray, rows: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``rows`` whose work stays within ``VISITS``, or of one row."""
    done, at = np.cumsum(work), 0
    while at < len(work):
        fits = int(np.searchsorted(done, (done[at - 1] if at else 0) + VISITS, side="right"))
        to = max(at + 1, min(at + rows, fits))
        yield at, to
        at = to


def score_batch(index: ItemIndex, weights: np.ndarray, factors: np.ndarray, entries: np.ndarray, terms: np.ndarray,
                counts: np.ndarray, docs: np.ndarray, best: Best) -> None:
    """Run the documents' term counts through the index and offer every score to ``best``."""
    ends = np.cumsum(entries)
    visits = np.concatenate([[0], np.cumsum(index.lengths[terms])])
    work = visits[ends] - visits[ends - entries]
    for at, to in _runs(work, max(1, CELLS // max(index.items, 1))):
        own = slice(ends[at] - entries[at], ends[to - 1])
        doc, term, tf = np.repeat(np.arange(to - at), entries[at:to]), terms[own], counts[own]
        gain = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * factors[at:to][doc]))
        visited = ranges(index.starts[term], index.lengths[term])
        scores = np.zeros((to - at) * index.items, np.int64)
        np.add.at(scores, np.repeat(doc * index.items, index.lengths[term]) + index.item[visited],
                  np.repeat(gain, index.lengths[term]) * index.repeats[visited])
        best.offer(docs[at:to], scores.reshape(to - at, index.items))


def _search_block(docs: DataFrame, block: DataFrame, most: int) -> DataFrame:
    """The best documents of one block of items, ``block`` being a frame of ``item, text``."""
    spark = docs.sparkSession
    queries = block.toArrow()
    index = spark.sparkContext.broadcast(ItemIndex(queries.column("text").to_pylist()))

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sizes, entries, terms, counts = index.value.count(texts)
            at = pa.array(np.concatenate([[0], np.cumsum(entries)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), pa.array(sizes), pa.ListArray.from_arrays(at, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(at, pa.array(counts, pa.int32()))], names=["doc", "size", "terms", "counts"])

    counted = stage(docs.mapInArrow(count, "doc bigint, size bigint, terms array<int>, counts array<int>"), "item-terms")
    total = counted.agg(F.count_if(F.col("size") > 0).alias("docs"), F.sum("size").alias("terms")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
    n_docs, n_terms = total["docs"], max(total["terms"] or 0, 1)
    weights = np.zeros(len(index.value.numbers), np.int64)
    for term, n in zip(holding.column("term").to_pylist(), holding.column("n").to_pylist()):
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))

    @releasing
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        best = Best(index.value.items, most)
        for rows in batches:
            size, terms, counts = (rows.column(c) for c in ("size", "terms", "counts"))
            entries = np.diff(terms.offsets.to_numpy()).astype(np.int64)
            factors = 75 + 25 * size.to_numpy() * n_docs // n_terms
            score_batch(index.value, weights, factors, entries, terms.flatten().to_numpy().astype(np.int64),
                        counts.flatten().to_numpy().astype(np.int64), rows.column("doc").fill_null(NULL_KEY).to_numpy(), best)
        task = np.full(len(best.item), TaskContext.get().partitionId(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (task, best.item, best.doc, best.score)],
                                         names=["task", "item", "doc", "score"])

    heaps = counted.mapInArrow(search, "task int, item bigint, doc bigint, score bigint")
    order = [F.desc("score"), F.asc("doc")]
    for by in (["item", F.pmod("task", F.lit(256))], ["item"]):
        heaps = heaps.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= most)
    names = spark.createDataFrame(queries.select(["item"]).append_column("number", pa.array(range(len(queries)), pa.int64())))
    return heaps.join(names.withColumnRenamed("item", "name"), F.col("item") == F.col("number")).select(
        "name", "rank", F.when(F.col("doc") != NULL_KEY, F.col("doc")).alias("doc"), "score")


def search_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                 item_text: str = "text", most: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``most`` best documents of every item: ``item_key, rank, key, score``.

    All documents are ranked by their whole texts; only scores above 0 count.
    Items or documents without a term have no results. Equal scores go by
    ascending document key, which is an integer; a NULL key sorts first. Rows that
    repeat both columns of an item are one item; repeated documents all take a
    rank. Items beyond ``block_bytes`` of text are searched in several blocks,
    each with one run over the documents.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    queries = items.select(F.col(item_key).alias("item"), F.col(item_text).cast("string").alias("text")).distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = None
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number)
        part = _search_block(rows, block, most)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("name").alias(item_key), "rank", F.col("doc").alias(key), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return search_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
