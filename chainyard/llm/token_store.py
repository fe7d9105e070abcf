"""Token-id files with constant-time access by document key.

Documents are written in ascending key order as shards of raw token ids. Each
shard carries a minimal perfect hash index: it maps the shard's n keys to n
slots without storing the keys, and every slot holds the key's fingerprint and
where its ids begin. A lookup hashes the key, reads one slot and compares the
fingerprint; no search, no key list.

A shard is one row of a Parquet table, so Spark's commit protocol covers the
writes and any store that Spark reaches can hold them:

=============  ======================================================
column         content
=============  ======================================================
part, piece    position of the shard: partition, then order within it
n_tokens       ids in the shard
width          bytes of one id, 2 or 4
payload        the ids, little-endian, one document after another
lengths        ids of each document, little-endian unsigned 32-bit
index          the hash index, see ``KeyIndex``
keys           the keys in order, for scans; lookups do not read them
=============  ======================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainyard.llm.texts import PieceEncoder, library_encoder, releasing, split_at_spaces, text_slices, tokenizer_file
from chainyard.session import work_dir
from chainyard.sources.feeds import read_table

END_ID = 2
SHARD_IDS = 2 << 20
#: Stands for a NULL key, which sorts first.
NULL_KEY = np.iinfo(np.int64).min
SHARD_SCHEMA = ("part int, piece int, n_tokens bigint, width int, payload binary, lengths binary, index binary, "
                "keys array<bigint>")


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys (the finalizer of SplitMix64 over key and seed)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Minimal perfect hash over distinct integer keys, with a fingerprint and two values per slot.

    Level by level, the keys still without a slot hash into a bit array twice
    their number; those that land alone take that bit. A key's slot is the
    number of set bits before its own. Bits of all levels lie in one array with
    counts per 64-bit word, so a lookup touches a bounded number of words
    (under two levels on average).
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray, slots: np.ndarray):
        self.sizes, self.words, self.slots = sizes, words, slots
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.level_at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    SLOT = np.dtype([("fingerprint", "<u4"), ("first", "<u4"), ("start", "<u8")])

    @classmethod
    def build(cls, keys: np.ndarray, first: np.ndarray, start: np.ndarray) -> "KeyIndex":
        left, sizes, words = keys.astype(np.int64), [], []
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = (_mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[at]]
        index = cls(np.array(sizes, np.int64), np.concatenate(words) if words else np.zeros(0, "<u8"),
                    np.zeros(len(keys), cls.SLOT))
        slots = index._slots_of(keys)
        index.slots["fingerprint"][slots] = cls._fingerprints(keys)
        index.slots["first"][slots], index.slots["start"][slots] = first, start
        return index

    @staticmethod
    def _fingerprints(keys: np.ndarray) -> np.ndarray:
        return (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        """Slot per key; -1 where no level has a bit for it."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self.level_at[level] + (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[open_[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(below)
            open_ = open_[~hit]
        return found

    def lookup(self, keys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per key: whether it is there, its first document in the shard, and where that one's ids begin.

        A key that was never indexed passes the fingerprint once in 2**32.
        """
        keys = np.asarray(keys, np.int64)
        slots = self._slots_of(keys)
        entry = self.slots[np.maximum(slots, 0)] if len(self.slots) else np.zeros(len(keys), self.SLOT)
        return (slots >= 0) & (entry["fingerprint"] == self._fingerprints(keys)), entry["first"], entry["start"]

    def to_bytes(self) -> bytes:
        head = np.array([len(self.sizes), len(self.words), len(self.slots)], "<i8")
        return b"".join(x.tobytes() for x in (head, self.sizes.astype("<i8"), self.words, self.slots))

    @classmethod
    def from_bytes(cls, data: bytes) -> "KeyIndex":
        levels, words, slots = np.frombuffer(data, "<i8", 3)
        at = 24 + 8 * int(levels)
        return cls(np.frombuffer(data, "<i8", int(levels), 24), np.frombuffer(data, "<u8", int(words), at),
                   np.frombuffer(data, cls.SLOT, int(slots), at + 8 * int(words)))


class Shard:
    """One written shard, opened for reading."""

    def __init__(self, width: int, payload: bytes, lengths: bytes, index: bytes):
        self.ids = np.frombuffer(payload, f"<u{width}")
        self.lengths = np.frombuffer(lengths, "<u4")
        self.index = KeyIndex.from_bytes(index)

    def get(self, key: int | None) -> np.ndarray | None:
        """The ids of a document, or None; of several documents with that key, the first."""
        found, first, start = self.index.lookup([NULL_KEY if key is None else key])
        return self.ids[int(start[0]): int(start[0]) + int(self.lengths[first[0]])] if found[0] else None


def make_shard(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray, width: int) -> dict:
    """The columns of a shard from documents in key order; a repeated key is indexed at its first document."""
    distinct, first = np.unique(keys, return_index=True)
    start = np.cumsum(lengths) - lengths
    index = KeyIndex.build(distinct, first, start[first])
    return {"n_tokens": int(lengths.sum()), "width": width, "payload": ids.astype(f"<u{width}").tobytes(),
            "lengths": lengths.astype("<u4").tobytes(), "index": index.to_bytes(), "keys": keys}


@lru_cache(maxsize=1)
def _encoder(file: str) -> tuple[PieceEncoder, int]:
    """Encoder and bytes per id of a vocabulary file. A worker process keeps them, and the pieces learned, for its next task."""
    return library_encoder(file, split_at_spaces), 2 if Tokenizer.from_file(file).get_vocab_size() <= 1 << 16 else 4


def write_token_store(docs: DataFrame, path: str, tokenizer: str, folder: str | None = None, key: str = "doc_id",
                      text: str = "text", end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> None:
    """Encode every whole text, add ``end_id`` and write the shards to ``path`` in ascending key order.

    NULL texts count as empty, so they hold ``end_id`` alone. NULL keys come
    first. A document's ids stay in one shard; a shard is closed at
    ``shard_ids`` ids. Columns other than ``key`` and ``text`` are not stored.
    """
    @releasing
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, width = _encoder(tokenizer_file(tokenizer, folder))
        width = max(width, 2 if end_id < 1 << 16 else 4)
        part, piece, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            keys, lengths, ids = (np.concatenate(x) for x in zip(*held))
            shard = {"part": part, "piece": piece} | make_shard(keys, lengths, ids, width)
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(shard.values(), SHARD_TYPES)], names=list(shard))

        for rows, texts in text_slices(batches):
            ids, at = encode(texts)
            keys = np.array([NULL_KEY if k is None else k for k in rows.column("key").to_pylist()], np.int64)
            held.append((keys, np.diff(at) + 1, np.insert(ids, at[1:], end_id)))
            size += len(ids) + len(texts)
            if size >= shard_ids:
                yield close()
                piece, held, size = piece + 1, [], 0
        if held:
            yield close()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    tie = F.xxhash64("text")
    (rows.repartitionByRange("key", tie).sortWithinPartitions("key", tie)
     .mapInArrow(shards, SHARD_SCHEMA).write.mode("errorifexists").parquet(path))


SHARD_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(),
               pa.list_(pa.int64())]


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Written shards with ``start``, the ids of all shards before them.

    Ids per partition are summed first; one row per partition of the write
    reaches the driver.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts, at = [], 0
    for row in parts:
        starts.append((row["part"], at))
        at += row["n"]
    from pyspark.sql import Window

    before = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("piece")) - F.col("n_tokens")
    offsets = shards.select("part", "piece", before.alias("_in_part")).join(
        spark.createDataFrame(starts, "part int, _before bigint"), "part")
    return shards.join(offsets.select("part", "piece", (F.col("_before") + F.col("_in_part")).alias("start")),
                       ["part", "piece"])


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store, fetched through its shard's index: key, start, length, checksum."""
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

    @releasing
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, payload, lengths, index, keys, start = (
                    batch.column(c)[row] for c in ("width", "payload", "lengths", "index", "keys", "start"))
                shard = Shard(width.as_py(), payload.as_buffer(), lengths.as_buffer(), index.as_buffer())
                keys = keys.values.to_numpy()
                found, first, at = shard.index.lookup(keys)
                if not found.all():
                    raise ValueError("a stored key is missing from its shard's index")
                nth = np.arange(len(keys)) - first  # of documents with the same key
                at = at.astype(np.int64)
                if nth.any():
                    ends = np.cumsum(shard.lengths, dtype=np.int64)
                    at = np.where(nth > 0, ends - shard.lengths, at)
                lengths = shard.lengths[first + nth].astype(np.int64)
                wide = shard.ids.astype("<u4")
                crc = [zlib.crc32(wide[a: a + n]) for a, n in zip(at.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NULL_KEY), pa.array(at + start.as_py()), pa.array(lengths),
                     pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_store(spark, path).mapInArrow(fetch, schema)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json",
                         folder: str | None = None) -> DataFrame:
    """Write all documents as token files and read each one back through the index."""
    path = work_dir(spark, "token-store")
    write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer, folder)
    return stored_documents(spark, path)
