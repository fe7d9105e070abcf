"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A shingle is five words in a row; its weight grows with the logarithm of its
count. Every shingle starts a Poisson process whose rate is its weight, and each
arrival claims one of a document's registers unless an earlier one holds it. A
document is done when every process has passed its latest register, long before
most processes end. Two documents agree in a register with the probability
Jaccard similarity of their weighted shingles.

Where one version of a text repeats lines, that is far below the similarity of
the sets. So a document with repeated shingles has a second signature, in which
all weigh the same; without repeats both are equal. Of any two documents the
equal-weight signatures agree with the probability that their sets are similar.

Documents that agree in a band of registers are candidates. Candidates are
verified on their whole sets of shingles. To keep a large group of copies from
becoming all its pairs, a bucket's documents are compared with one of them at a
time; the few that stay unconnected are then matched by their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainyard.llm.components import components
from chainyard.llm.membership import bit_map, may_hold
from chainyard.llm.texts import PieceNumbers, ranges, releasing, text_slices, unused_name
from chainyard.sources.feeds import read_table
from chainyard.sources.staging import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A power of two.
REGISTERS = 128
#: 21 bands of 6: a pair at similarity 0.8 is missed once in 600, one at 0.9 once in ten million.
BAND = 6
#: How often a bucket is compared with one of its documents before the rest is compared in full.
PIVOT_TURNS = 2

_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Shingler:
    """Hashes of the word shingles of many texts at once; words are compared in lower case."""

    def __init__(self):
        self._reset()

    def _reset(self) -> None:
        self.known, self.hashes = PieceNumbers(), np.zeros(0, np.uint64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Shingle hashes in text order with the text each belongs to.

        A text of one to four words is one shingle; one without words has none.
        """
        if len(self.known) > 1_000_000:
            self._reset()
        words = [t.lower().split() for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        numbers = self.known.numbers([w for ws in words for w in ws])
        new, self.known.new = self.known.new, []
        self.hashes = np.concatenate([self.hashes, np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new))])
        word = np.concatenate([self.hashes[numbers], np.zeros(SHINGLE_WORDS, np.uint64)])
        starts, many = np.cumsum(counts) - counts, np.where(counts > 0, np.maximum(1, counts - SHINGLE_WORDS + 1), 0)
        at, owner = ranges(starts, many), np.repeat(np.arange(len(texts)), many)
        shingle = np.zeros(len(at), np.uint64)
        for k in range(SHINGLE_WORDS):
            inside = k < counts[owner] if k else True
            shingle = np.where(inside, (shingle ^ word[at + k]) * _U(0x9E3779B97F4A7C15) + _U(k + 1), shingle)
            shingle ^= shingle >> _U(29)
        return _mix(shingle), owner


def weighted(shingles: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text, in ascending order, with their text and weight."""
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])])[:len(order)])
    counts = np.diff(np.concatenate([first, [len(order)]]))
    return shingles[first], owner[first], 1 + np.log(np.maximum(counts, 1))


def prob_min_hash(shingles: np.ndarray, owner: np.ndarray, weight: np.ndarray, texts: int,
                  registers: int = REGISTERS) -> np.ndarray:
    """Signature rows: for every register the shingle that arrived first; 0 for texts without shingles.

    The i-th arrival of a shingle goes to the i-th register of its own random
    order, with waiting times to match, so no process runs longer than there
    are registers.
    """
    times, winners = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    step, begin = (_mix(shingles ^ _U(0xA5A5A5A5)) | _U(1)), _mix(shingles ^ _U(0x5A5A5A5A))
    now = np.zeros(len(shingles))
    for i in range(registers):
        chance = (_mix(shingles + _U((i + 1) * 0x632BE59BD9B4E019 % (1 << 64))) >> _U(11)).astype(float) + 0.5
        now = now - np.log(chance * 2.0 ** -53) / weight * (registers / (registers - i))
        latest = times.reshape(texts, registers).max(1)
        on = now < latest[owner]
        if not on.all():
            shingles, owner, weight, now, step, begin = (x[on] for x in (shingles, owner, weight, now, step, begin))
        if not len(now):
            break
        place = owner * registers + ((begin + step * _U(i)) % _U(registers)).astype(np.int64)
        np.minimum.at(times, place, now)
        won = times[place] == now
        winners[place[won]] = shingles[won]
    return winners.reshape(texts, registers)


def band_keys(signatures: np.ndarray, band: int = BAND) -> np.ndarray:
    """One 64-bit key per text and band; keys of different bands differ."""
    bands = signatures.shape[1] // band
    parts = signatures[:, :bands * band].reshape(len(signatures), bands, band)
    keys = np.broadcast_to(_mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2])
    for k in range(band):
        keys = _mix(keys * _U(0x9E3779B97F4A7C15) ^ parts[:, :, k])
    return keys.view(np.int64)


def document_bands(shingles: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct band keys of both signatures of every text, and where each text's keys begin (one more at the end)."""
    shingles, owner, weight = weighted(shingles, owner)
    keys = band_keys(prob_min_hash(shingles, owner, weight, texts))
    repeating = np.unique(owner[weight > 1])
    on = np.isin(owner, repeating)
    even = band_keys(prob_min_hash(shingles[on], np.searchsorted(repeating, owner[on]), np.ones(on.sum()), len(repeating)))
    of = np.repeat(np.concatenate([np.arange(texts), repeating]), keys.shape[1])
    of, keys = np.unique(np.stack([of, np.concatenate([keys, even]).ravel()]), axis=1)
    return keys, np.searchsorted(of, np.arange(texts + 1)).astype(np.int32)


def _identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id`` and ``text``; a document without id goes by a hash of its text."""
    whole = F.col(text).cast("string")
    return docs.select(F.coalesce(F.col(key).cast("long"), F.xxhash64(whole)).alias("id"), whole.alias("text"))


def signatures(rows: DataFrame) -> DataFrame:
    """``id``, ``words`` (a digest of the whole word sequence) and ``bands`` of every document."""
    @releasing
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for part, texts in text_slices(batches, most=8 << 20):
            keys, at = document_bands(*shingler(texts), len(texts))
            words = [xxhash.xxh128_digest(" ".join(t.lower().split())) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(words, pa.binary()), pa.ListArray.from_arrays(at, keys)],
                names=["id", "words", "bands"])

    return rows.mapInArrow(sign, "id bigint, words binary, bands array<bigint>")


def shingle_sets(rows: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Sorted distinct 32-bit shingle hashes of the documents whose id ``wanted`` may hold."""
    @releasing
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        chosen = (b.filter(pa.array(may_hold(wanted, b.column("id").to_numpy()))) for b in batches)
        for part, texts in text_slices(chosen):
            shingles, owner = shingler(texts)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            short = (shingles >> _U(32)).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([np.unique(short[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                names=["id", "shingles"])

    return rows.mapInArrow(sets, "id bigint, shingles binary").dropDuplicates(["id"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those of the (a, b) whose sets of shingles have at least this Jaccard similarity."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            low, high = sorted((len(x), len(y)))
            if low < similarity * high - 1e-6:
                out.append(False)
                continue
            both = np.sort(np.concatenate([np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(shared >= similarity * (len(both) - shared) - 1e-9)
        return pd.Series(out, dtype=bool)

    return (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .where(similar("of_a", "of_b")).select("a", "b"))


def rare_first_pairs(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) in different parts that may be similar, at least one of them ``outside``.

    ``members`` holds ``node, part, outside``. With shingles in one order for
    all, two sets can only be similar if they share one of their first
    (1 - similarity) * size + 1. The order puts the rarest first, so a document
    whose own changes fill that beginning meets nobody, however large the group
    that it resembles.
    """
    @releasing
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                packed = [np.frombuffer(x, "<u4").astype(np.int64) for x in part.column("shingles").to_pylist()]
                sizes = [len(x) for x in packed]
                repeat = lambda c: pa.array(np.repeat(part.column(c).to_numpy(zero_copy_only=False), sizes))
                yield pa.RecordBatch.from_arrays(
                    [repeat("node"), repeat("part"), repeat("outside"), pa.array(np.repeat(sizes, sizes).astype(np.int64)),
                     pa.array(np.concatenate([np.zeros(0, np.int64), *packed]))], names=["node", "part", "outside", "size", "shingle"])

    rows = stage(members.join(sets, members["node"] == sets["id"]).select("node", "part", "outside", "shingles").mapInArrow(
        unpack, "node bigint, part bigint, outside boolean, size bigint, shingle bigint"), "members")
    counts = rows.groupBy(F.col("shingle").alias("_shingle")).agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.coalesce("documents", F.lit(1)), "shingle"))
    begin = (rows.join(counts, F.struct("shingle") == F.struct("_shingle"), "left").withColumn("place", place)
             .where((F.col("place") <= F.floor((1 - similarity) * F.col("size") + 1e-9) + 1) & (F.col("documents") > 1)))
    begin = stage(begin.select("node", "part", "outside", "shingle", "size", "place"), "beginnings")
    apart = begin.where("outside").select("shingle", F.col("node").alias("x"), F.col("part").alias("of_x"),
                                          F.col("size").alias("size_x"), F.col("place").alias("place_x"))
    # From the first shared shingle on, at most the shorter rest can be shared too.
    shared = 1 + F.least(F.col("size") - F.col("place"), F.col("size_x") - F.col("place_x"))
    needed = similarity / (1 + similarity) * (F.col("size") + F.col("size_x"))
    return (apart.join(begin, "shingle").where((F.col("part") != F.col("of_x")) & (shared >= needed - 1e-6))
            .select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct())


def _connect(bands: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Components of the similar pairs among documents that share a band: ``node, component``.

    In each turn the documents outside their bucket's largest component are
    compared with one document inside it, which connects most. After the last
    turn the rest is compared with all that ``rare_first_pairs`` finds.
    """
    found = links = None
    for turn in range(PIVOT_TURNS + 1):
        placed = bands.withColumn("part", F.col("node")) if found is None else bands.join(found, "node", "left").select(
            "band", "node", F.coalesce("component", "node").alias("part"))
        placed = stage(placed, "placed")
        parts = placed.groupBy("band", "part").agg(
            F.count(F.lit(1)).alias("n"), F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("pivot"))
        mixed = (parts.groupBy("band").agg(F.max(F.struct("n", "part", "pivot")).alias("top"), F.sum("n").alias("size"))
                 .where("size > top.n").select("band", F.col("top.part").alias("largest"), F.col("top.pivot").alias("pivot")))
        left = stage(placed.join(mixed, "band"), "mixed")  # buckets whose documents are not all connected
        if left.isEmpty():
            break
        if turn < PIVOT_TURNS:
            pairs = left.where("part <> largest").select(
                F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).distinct()
        else:
            members = left.groupBy("node", "part").agg(F.max(F.col("part") != F.col("largest")).alias("outside"))
            pairs = rare_first_pairs(members, sets, similarity)
        similar = stage(similar_pairs(pairs, sets, similarity), "links")
        links = similar if links is None else links.unionByName(similar)
        found = components(links)
    return bands.select("node", F.col("node").alias("component")).limit(0) if found is None else found


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Class of every document: ``key, class_id, kept``.

    A class holds documents that chains of similar pairs connect; its id is the
    smallest id in it, and that document is the one to keep. Texts with the same
    words in the same order are equal, texts without words too. Rows that repeat
    an id are one document. A NULL id gets a class id made from its text.
    """
    rows = _identified(docs, key, text)
    signed = stage(signatures(rows), "signatures")
    equal = signed.groupBy("words").agg(F.min("id").alias("node"), F.min_by("bands", "id").alias("bands"))
    bands = stage(equal.select("node", F.explode("bands").alias("band"))
                  .join(signed.select(F.explode("bands").alias("band")).groupBy("band").agg(F.count(F.lit(1)).alias("n"))
                        .where("n > 1").select("band"), "band", "left_semi"), "bands")
    sets = stage(shingle_sets(rows, bit_map(bands, "node")), "shingles")
    found = _connect(bands, sets, similarity)

    nodes = equal.select(F.col("words").alias("_words"), "node").join(found, "node", "left").select(
        "_words", F.coalesce("component", "node").alias("class_id"))
    return (signed.join(nodes, F.struct("words") == F.struct("_words"))
            .select(F.col("id").alias(key), "class_id", (F.col("id") == F.col("class_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """One document of every class, with all its columns."""
    name = unused_name("kept_id", docs)
    kept = near_duplicates(docs, key, text, similarity).where("kept").select(F.col(key).alias(name)).distinct()
    same = F.coalesce(F.col(key).cast("long"), F.xxhash64(F.col(text).cast("string"))) == F.col(name)
    return docs.join(kept, same, "left_semi")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
