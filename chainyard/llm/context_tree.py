"""Language-model scores by context-tree weighting.

A text is read as words in lower case, each followed by a space, and one line
end after the last. Every byte is eight binary decisions, and every decision is
predicted from the bytes before it, by Krichevsky-Trofimov estimates for
contexts of length zero to ``DEPTH``. Context-tree weighting mixes all these
depths with the weights that the counts themselves imply, so no depth has to be
chosen.

The tree grows with the corpus and stays distributed: one level is one grouped
table. Mixing weights are summed from the deepest level up, predictions are
passed down again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.llm.texts import PieceNumbers, releasing, text_slices
from chainyard.sources.feeds import read_table
from chainyard.sources.staging import stage

DEPTH = 5
FOLDS, HELD_OUT = 5, 1
#: Most frequent entries of a table that each task holds; all others are joined.
HEAD_WORDS = 200_000
HEAD_EVENTS = 1_000_000


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case; the empty word after them is the end."""
    return [*text.encode().lower().split(), b""]


def _key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def count_words(rows: DataFrame) -> DataFrame:
    """``key, word, n`` for all words of rows of ``text, learn``; ``n`` counts only rows to learn from."""
    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = PieceNumbers(), np.zeros(0, np.int64)

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(map(_key, known), pa.int64()), pa.array(list(known), pa.binary()),
                                               pa.array(totals)], names=["key", "word", "n"])

        for part, texts in text_slices(batches):
            words = [words_of(t) for t in texts]
            numbers = known.numbers([w for ws in words for w in ws])
            known.new.clear()
            learn = np.repeat(part.column("learn").to_numpy(zero_copy_only=False), [len(w) for w in words])
            found = np.bincount(numbers[learn], minlength=len(known))
            found[:len(totals)] += totals
            totals = found
            if len(known) > 1_000_000:
                yield flush()
                known, totals = PieceNumbers(), np.zeros(0, np.int64)
        if known:
            yield flush()

    return (rows.mapInArrow(count, "key bigint, word binary, n bigint").groupBy("key")
            .agg(F.first("word").alias("word"), F.sum("n").alias("n")))


def byte_events(texts: list[str], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ``depth`` bytes before it, as one number; and the text it belongs to.

    The predicted byte takes the lowest place, the one before it the next.
    Before a text stand zeros.
    """
    parts = [b" ".join(words_of(t)) + b"\n" for t in texts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    gap = bytes(depth)
    data = np.frombuffer(gap + gap.join(parts), np.uint8).astype(np.int64)
    events = data[depth:].copy()
    for back in range(1, depth + 1):
        events |= data[depth - back: len(data) - back] << (8 * back)
    inside = np.ones(len(events), bool)
    for k in range(depth):
        inside[np.cumsum(lengths + depth)[:-1] - depth + k] = False
    return events[inside], np.repeat(np.arange(len(texts)), lengths)


def _add_up(events: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(events, kind="stable")
    events, n = events[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], events[1:] != events[:-1]])[:len(events)])
    return events[first], np.add.reduceat(n, first) if len(first) else n


def count_events(rows: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``event, n``: how often each byte followed its context, in rows of ``text, learn``.

    Events that only other rows hold come with a count of zero, which leaves
    every estimate as it is.
    """
    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part, texts in text_slices(batches):
            learn = part.column("learn").to_numpy(zero_copy_only=False)
            for use in (True, False):
                events = np.sort(byte_events([t for t, l in zip(texts, learn) if l == use], depth)[0])
                first = np.flatnonzero(np.concatenate([[True], events[1:] != events[:-1]])[:len(events)])
                held.append((events[first], np.diff(np.concatenate([first, [len(events)]])) * use))
                size += len(first)
            if size > 4_000_000:
                held = [_add_up(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > 2_000_000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, held[0])), names=["event", "n"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _add_up(*map(np.concatenate, zip(*held))))), names=["event", "n"])

    return rows.mapInArrow(count, "event bigint, n bigint").groupBy("event").agg(F.sum("n").alias("n"))


def _log_gamma(x):
    """Natural log of the gamma function by Stirling's series, moved up by eight to be exact for small x."""
    up = x + 8
    series = (up - 0.5) * F.log(up) - up + 0.5 * math.log(2 * math.pi) + 1 / (12 * up) - 1 / (360 * up * up * up)
    steps = x
    for k in range(1, 8):
        steps = steps * (x + k)
    return series - F.log(steps)


def _estimate():
    """Log probability that the Krichevsky-Trofimov estimator gives to ``zeros`` and ``ones``."""
    a, b = F.col("zeros").cast("double"), F.col("ones").cast("double")
    return _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - math.log(math.pi)


def _decisions(events: DataFrame) -> DataFrame:
    """The eight binary decisions of each event: the ``node`` of the byte's tree and the ``bit`` taken."""
    byte = F.col("event").bitwiseAND(F.lit(255))
    return (events.select("*", F.explode(F.array(*[F.lit(k) for k in range(8)])).alias("k"))
            .select("*", F.shiftright("event", 8).alias("context"), byte.alias("byte"))
            .select("*", F.expr("cast(shiftleft(1, k) + shiftright(byte, 8 - k) AS INT)").alias("node"),
                    F.expr("shiftright(byte, 7 - k) & 1").alias("bit")))


def byte_scores(events: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``event, n, score``: the weighted tree's log10 probability of each byte after its context."""
    level = (_decisions(events).groupBy("context", "node")
             .agg(F.sum(F.when(F.col("bit") == 0, F.col("n")).otherwise(0)).alias("zeros"),
                  F.sum(F.when(F.col("bit") == 1, F.col("n")).otherwise(0)).alias("ones"))
             .withColumns({"weighted": _estimate(), "own": F.lit(1.0)}))
    levels = [stage(level, "context-level")]
    for length in range(depth - 1, -1, -1):
        # Half the weight is the node's own estimate, half the product of its longer contexts.
        above = (levels[-1].groupBy(F.col("context").bitwiseAND(F.lit((1 << 8 * length) - 1)).alias("context"), "node")
                 .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("longer"))
                 .withColumn("single", _estimate()))
        high, low = F.greatest("single", "longer"), F.least("single", "longer")
        total = high + F.log1p(F.exp(low - high)) - math.log(2)
        levels.append(stage(above.select("context", "node", "zeros", "ones", total.alias("weighted"),
                                         F.exp(F.col("single") - math.log(2) - total).alias("own")), "context-level"))
    one = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    passed = levels.pop().select("context", "node", (F.col("own") * one).alias("mixed"), (1 - F.col("own")).alias("left"))
    for length in range(1, depth + 1):
        shorter = passed.select(F.col("context").alias("_context"), F.col("node").alias("_node"), "mixed", "left")
        cut = F.col("context").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1))
        passed = levels.pop().join(shorter, (cut == F.col("_context")) & (F.col("node") == F.col("_node"))).select(
            "context", "node", (F.col("mixed") + F.col("left") * F.col("own") * one).alias("mixed"),
            (F.col("left") * (1 - F.col("own"))).alias("left"))
    # At most 255 nodes stand under a context.
    trees = passed.groupBy("context").agg(F.map_from_entries(F.collect_list(F.struct("node", "mixed"))).alias("tree"))
    score = " + ".join(f"log10(CASE WHEN shiftright(byte, {7 - k}) & 1 = 1 THEN tree[{1 << k} + shiftright(byte, {8 - k})] "
                       f"ELSE 1 - tree[{1 << k} + shiftright(byte, {8 - k})] END)" for k in range(8))
    return (events.select("event", "n", F.shiftright("event", 8).alias("context"), F.expr("cast(event & 255 AS INT)").alias("byte"))
            .join(trees, "context").select("event", "n", F.expr(score).alias("score")))


class Head:
    """The most frequent entries of a table, found through a few hash tables of fixed size."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.tables = keys, []
        self.shift = np.uint64(63 - max(1, len(keys)).bit_length())
        left = np.arange(len(keys))
        for turn in range(4):
            table, at = np.full(1 << int(64 - self.shift), -1, np.int32), self._place(keys[left], turn)
            table[at[::-1]] = left[::-1]  # of entries with the same place, the first stays
            self.tables.append(table)
            left = left[table[at] != left]

    def _place(self, keys: np.ndarray, turn: int) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 0x1234567890ABCDE2 * turn)
        return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 for those that are not held."""
        found, left = np.full(len(keys), -1, np.int32), None
        if not len(self.keys):
            return found
        for turn, table in enumerate(self.tables):
            wanted = keys if left is None else keys[left]
            at = table[self._place(wanted, turn)]
            at[self.keys[at] != wanted] = -1
            if left is None:
                found = at
            else:
                found[left] = at
            left = np.flatnonzero(found < 0)
            if not len(left):
                break
        return found


@dataclass
class Lookup:
    """A table of ``key, n`` and ``values``, and the function that gives the keys of texts and the text of each."""

    table: DataFrame
    values: list[str]
    head: int
    keys_of: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def add_sums(rows: DataFrame, lookups: list[Lookup]) -> DataFrame:
    """``rows`` of ``row, text`` as ``row`` and the sums of all values over the entries that the text refers to.

    The most frequent entries of each table (largest ``n``, ``head`` of them)
    are sent to every task; references to others are joined, so none is lost.
    """
    heads = [x.table.orderBy(F.desc("n"), "key").limit(x.head).select("key", *x.values).toArrow() for x in lookups]
    held = [(x.keys_of, t.column("key").to_numpy(), [t.column(v).to_numpy().astype(float) for v in x.values])
            for x, t in zip(lookups, heads)]
    names = [v for x in lookups for v in x.values]
    rests = [f"rest_{i}" for i in range(len(lookups))]

    @releasing
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [(keys_of, Head(keys), values) for keys_of, keys, values in held]
        for part, texts in text_slices(batches, most=2 << 20):
            sums, rest = [], []
            for keys_of, head, values in entries:
                wanted, owner = keys_of(texts)
                at = head.find(wanted)
                missed = at < 0
                ends = np.cumsum(np.bincount(owner[missed], minlength=len(texts)))
                rest.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), wanted[missed]))
                at, owner = at[~missed], owner[~missed]
                sums += [pa.array(np.bincount(owner, v[at], len(texts))) for v in values]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("row"), *sums, *rest], names=["id", "row", *names, *rests])

    schema = rows.select(F.lit(0).cast("long").alias("id"), "row", *[F.lit(0.0).alias(v) for v in names],
                         *[F.array().cast("array<bigint>").alias(r) for r in rests]).schema
    partial = stage(rows.select(F.monotonically_increasing_id().alias("id"), "row", "text").mapInArrow(add, schema), "sums")
    # One sum per row and table for what the heads lack, then everything together by row.
    total = partial.select("id", "row", *names)
    for x, rest in zip(lookups, rests):
        found = partial.select("id", F.explode(rest).alias("key")).join(x.table, "key")
        total = total.unionByName(found.select("id", *x.values), allowMissingColumns=True)
    return total.groupBy("id").agg(F.first("row", ignorenulls=True).alias("row"), *[F.sum(v).alias(v) for v in names]).drop("id")


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tokens of texts, and the text of each."""
    known = PieceNumbers()
    words = [words_of(t) for t in texts]
    numbers = known.numbers([w for ws in words for w in ws])
    return np.fromiter(map(_key, known), np.int64, len(known))[numbers], np.repeat(np.arange(len(texts)), [len(w) for w in words])


def score_texts(docs: DataFrame, held_out, key: str = "doc_id", text: str = "text", depth: int = DEPTH) -> DataFrame:
    """Score every whole text with a model learned from the rows that are not ``held_out``.

    Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are words and one end per text. ``base_score`` is that of
    single words with half a count added each; ``score`` that of the context
    tree, both as log10 probabilities. NULL texts are empty: their only token is
    the end. Rows that repeat are scored alike, each on its own.
    """
    rows = docs.select(F.struct(F.col(key).alias("key"), held_out.alias("held_out")).alias("row"),
                       F.col(text).cast("string").alias("text"))
    learned = rows.select("text", (~F.col("row.held_out")).alias("learn"))
    words = stage(count_words(learned), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    tokens = words.select("key", "n", F.log10((F.col("n") + 0.5) / (total + 0.5 * (distinct + 1))).alias("base_score"),
                          F.lit(1.0).alias("n_tokens"), (F.col("n") > 0).cast("double").alias("n_known"))
    tree = stage(byte_scores(stage(count_events(learned, depth), "events"), depth).withColumnRenamed("event", "key"), "byte-scores")
    sums = add_sums(rows, [Lookup(tokens, ["n_tokens", "n_known", "base_score"], HEAD_WORDS, word_keys),
                           Lookup(tree, ["score"], HEAD_EVENTS, lambda texts: byte_events(texts, depth))])
    return sums.select(
        F.col("row.key").alias(key), "row.held_out", F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; one fold in five, by checksum of the id, is held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return score_texts(read_table(spark, data_dir, "documents"), F.coalesce(fold == HELD_OUT, F.lit(False)))
