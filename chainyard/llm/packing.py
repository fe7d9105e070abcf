"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, what attention within documents takes). A piece goes
to the open sequence that has room in all three and fits best: the one whose
remaining capacities are smallest after placing it, or whose remaining
capacities point most in the piece's own direction.

Documents longer than a sequence are cut so that only their first piece is
short. Pieces are dealt into groups of bounded size that are packed side by
side; a group leaves about one sequence partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.llm.texts import byte_level_encoder, releasing, text_slices, tokenizer_file
from chainyard.sources.feeds import read_table
from chainyard.sources.staging import stage

SEQUENCE_TOKENS = 1024
END_ID = 2
GROUP_PIECES = 40_000


def cut(n_tokens: int, most: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first, which may be shorter."""
    first = (n_tokens - 1) % most + 1
    return [(0, first), *[(at, most) for at in range(first, n_tokens, most)]]


def token_pieces(docs: DataFrame, tokenizer: str, folder: str | None = None, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID, most: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Encode every whole text, add ``end_id`` and cut: ``doc_id, piece, start, length, ids_crc32`` (and ``ids``).

    A NULL or empty text is one piece that holds ``end_id``. NULL keys stay NULL.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    @releasing
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer_file(tokenizer, folder), special_tokens=True)
        for rows, texts in text_slices(batches):
            ids, at = encode(texts)
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            out = []
            for n, (doc_id, begin) in enumerate(zip(rows.column("doc_id").to_pylist(), at[:-1].tolist())):
                begin += n  # an end id after each document before
                for k, (start, length) in enumerate(cut(int(at[n + 1]) + n + 1 - begin, most)):
                    part = ids[begin + start: begin + start + length]
                    out.append((doc_id, k, start, length, zlib.crc32(part), *([part.astype(np.int32)] * with_ids)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int32(), *[pa.int64()] * 3,
                                                           pa.list_(pa.int32())])],
                names=names + ["ids"] * with_ids)

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(pieces, schema + ", ids array<int>" * with_ids)


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], weights=(1.0, 1.0, 1.0),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset per piece, longest pieces first.

    ``capacity`` bounds a bin's tokens, documents and attention cost. ``rule``
    is ``norm`` (smallest weighted norm of what remains) or ``dot`` (largest
    weighted dot product of the piece with what the bin has left).
    """
    capacity, weights = np.asarray(capacity, float), np.asarray(weights, float)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    size = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / capacity
    if len(size) and size.max() > 1:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    smallest = size[order[-1]] if len(order) else None
    slack = 1e-9
    left, names, used = np.zeros((3, 64)), np.zeros(64, np.int64), np.zeros(64, np.int64)
    n_open = n_bins = 0
    for turn, i in enumerate(order):
        item = size[i][:, None]
        after = left[:, :n_open] - item
        fits = (after >= -slack).all(0)
        if fits.any():
            score = -(weights @ after ** 2) if rule == "norm" else weights @ (left[:, :n_open] * item)
            b = int(np.argmax(np.where(fits, score, -np.inf)))
        else:
            if n_open == left.shape[1]:
                left, names, used = (np.concatenate([x, np.zeros_like(x)], -1) for x in (left, names, used))
            b = n_open
            left[:, b], names[b], used[b] = 1, n_bins, 0
            n_open, n_bins = n_open + 1, n_bins + 1
        bins[i], offsets[i] = names[b], used[b]
        left[:, b] -= size[i]
        used[b] += lengths[i]
        if (left[:, b] < smallest - slack).any():  # nothing fits any more: the last open bin takes its place
            n_open -= 1
            left[:, b], names[b], used[b] = left[:, n_open], names[n_open], used[n_open]
    return bins, offsets


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int | None = None,
         attention: int | None = None, rule: str = "norm", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``doc_id, piece, start, length, ids_crc32``.

    Left out, the capacities for documents and attention cost are those that a
    sequence of ``tokens`` can reach at most, so they never cost a sequence.
    ``pieces`` is read twice and should be stored.
    """
    capacity = (tokens, documents or tokens, attention or tokens ** 2)
    groups = -(-pieces.count() // group_pieces) or 1

    def place(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity, rule=rule)
        return rows.drop(columns="_group").assign(sequence_id=bins + (int(group[0]) << 32), offset=offsets)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return (pieces.select("doc_id", "piece", "start", "length", "ids_crc32",
                          F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("_group"))
            .groupBy("_group").applyInPandas(place, schema))


def assemble(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The token ids of every sequence, from its placed pieces and pieces that hold ``ids``."""
    parts = placed.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Cut and pack all documents into sequences of 1024 tokens: one row per piece with its place."""
    return pack(stage(token_pieces(docs, tokenizer, folder), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the table, packed."""
    return pack_documents(read_table(spark, data_dir, "documents"))
