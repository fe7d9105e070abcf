"""Near-duplicate embeddings by iterative quantisation and multi-index hashing.

A rotation is learned on a bounded sample so that the signs of the rotated
coordinates lose as little as possible (iterative quantisation). The signs are
a vector's binary code. Hash tables file the code under some of its bits each, so
codes that differ in few bits agree in some table. The more vectors share a label,
the more bits a table takes, which keeps its buckets small, and the more tables
there are, which keeps the pairs found. Vectors that meet in a table are ranked by
their original coordinates.

Equal vectors are one entry with a count. Large buckets are split into blocks,
and each pair of blocks is a task of its own; a task returns one row per vector,
never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.llm.components import components
from chainyard.sources.feeds import read_table
from chainyard.sources.staging import stage

COSINE = 0.93
BITS = 64
#: A table takes as many bits as give its buckets this many vectors on average, within these bounds.
BUCKET_ROWS = 256
LEAST_BITS, MOST_BITS = 8, 24
#: Share of the tables' bits in which codes of linked vectors may differ; see ``table_bits``.
DIFFERING = 0.15
FIT_ROWS = 20_000
BLOCK_ROWS = 2_000


def learn_rotation(x: np.ndarray, rounds: int = 50, seed: int = 5) -> np.ndarray:
    """Columns that turn vectors into coordinates whose signs are balanced and lose least.

    Principal axes first, then alternately the nearest corner of the cube for
    every vector and the rotation that brings the vectors closest to theirs.
    """
    width = x.shape[1]
    bits = min(BITS, width)
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :bits]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    flat = x @ axes
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return axes @ turn


def table_bits(vectors: int) -> np.ndarray:
    """The code bits that each hash table takes, one row per table, for labels of up to ``vectors`` vectors.

    Codes that differ in a share of ``DIFFERING`` of their bits agree in a table of
    n bits with probability ``(1 - DIFFERING) ** n``. There are enough tables that
    such a pair meets about 2.2 times on average. Tables share no bit until all are used.
    """
    n = int(np.clip(np.ceil(np.log2(max(vectors, 1) / BUCKET_ROWS)), LEAST_BITS, MOST_BITS))
    tables = round(2.2 / (1 - DIFFERING) ** n)
    random, fresh, chosen = np.random.default_rng(3), np.arange(BITS), []
    for _ in range(tables):
        if len(fresh) < n:
            fresh = random.permutation(BITS)
        chosen.append(fresh[:n])
        fresh = fresh[n:]
    return np.array(chosen)


def codes(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The binary code of each vector, as a 64-bit integer."""
    signs = np.zeros((len(x), BITS), np.uint8)
    signs[:, :rotation.shape[1]] = x @ rotation >= 0
    return np.packbits(signs, axis=1, bitorder="little").view(np.int64)[:, 0]


def chunks_of(code: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """What each table files a code under: one row per code, one column per table."""
    return np.stack([((code[:, None] >> bits) & 1) @ (1 << np.arange(len(bits))) for bits in tables], 1)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_block(ids: np.ndarray, counts: np.ndarray, x: np.ndarray, code: np.ndarray, side: np.ndarray, earlier: np.ndarray,
               cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links and smallest linked id (itself included) per vector of one bucket or pair of blocks.

    With two values of ``side``, only pairs across them count. A pair that meets
    in an earlier table, whose code bits ``earlier`` masks, was counted there.
    """
    across = side.min() != side.max()
    a = np.flatnonzero(side == side.min()) if across else np.arange(len(ids))
    b = np.flatnonzero(side == side.max()) if across else a
    i, j = np.nonzero(x[a] @ x[b].T >= cosine)
    i, j = a[i], b[j]
    keep = (i < j) | across
    keep &= ((code[i] ^ code[j])[:, None] & earlier != 0).all(1)
    i, j = i[keep], j[keep]
    links = np.bincount(i, counts[j], len(ids)) + np.bincount(j, counts[i], len(ids))
    least = ids.copy()
    while len(i):
        low = np.minimum(least[i], least[j])
        if (low == least[i]).all() and (low == least[j]).all():
            break
        np.minimum.at(least, i, low)
        np.minimum.at(least, j, low)
    return links.astype(np.int64), least


def similar_embeddings(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                       cosine: float = COSINE, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Links and component of every vector: ``key, n_links, component_id, kept``.

    Vectors of one label and length link when their cosine in double precision
    is at least ``cosine`` and a table brings them together. NULL labels,
    NULL or zero vectors and those with NULL or non-finite components link with
    nothing. A component is named after its smallest id. Ids must not be NULL.
    """
    typed = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    sound = F.coalesce(F.col("label").isNotNull() & F.exists("vector", lambda v: v != 0)
                       & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    typed = typed.withColumn("vector", F.when(sound, F.col("vector")))
    distinct = stage(typed.where("vector IS NOT NULL").groupBy("label", "vector").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")

    sample = distinct.orderBy(F.xxhash64("node"), "node").limit(fit_rows).select("vector").toArrow().column(0).to_pylist()
    rotations = {n: learn_rotation(_unit(pd.Series([np.array(v) for v in sample if len(v) == n]))) for n in {len(v) for v in sample}}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            width = batch["vector"].map(len)
            for n, part in batch.groupby(width.to_numpy()):
                rotation = rotations[n] if n in rotations else np.eye(n)[:, :BITS]
                code = codes(_unit(part["vector"]), rotation)
                yield part.assign(code=code, chunks=list(chunks_of(code, tables)))

    largest = distinct.groupBy("label", F.size("vector")).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    tables = table_bits(largest)
    masks = np.bitwise_or.reduce(np.int64(1) << tables, axis=1)
    coded = distinct.mapInPandas(encode, distinct.select(
        "*", F.lit(0).cast("bigint").alias("code"), F.array().cast("array<bigint>").alias("chunks")).schema)
    coded = stage(coded, "codes")
    met = coded.select("*", F.posexplode("chunks").alias("table", "chunk"))
    bucket = F.xxhash64("label", F.size("vector"), "table", "chunk").alias("bucket")
    sizes = met.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / BLOCK_ROWS).cast("long").alias("blocks"))
    tasks = max(1, -(-coded.count() * len(tables) // BLOCK_ROWS))
    placed = (met.select("node", "copies", "vector", "code", "table", bucket).join(sizes, "bucket")
              .withColumn("side", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("cell", F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")))
              .select("node", "copies", "vector", "code", "table", "side", "cell", F.pmod("cell", F.lit(tasks)).alias("task")))

    def link(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["cell", "node"], ignore_index=True)
        ids, counts, side = (cells[c].to_numpy() for c in ("node", "copies", "side"))
        code, table, out = cells["code"].to_numpy(), cells["table"].to_numpy(), []
        begins = np.flatnonzero(np.diff(cells["cell"].to_numpy(), prepend=cells["cell"].iloc[0] ^ 1))
        for a, b in zip(begins, [*begins[1:], len(cells)]):
            if b - a > 1:
                links, least = link_block(ids[a:b], counts[a:b], _unit(cells["vector"].iloc[a:b]), code[a:b], side[a:b], masks[:table[a]], cosine)
                some = links > 0
                out.append(pd.DataFrame({"node": ids[a:b][some], "links": links[some], "least": least[some]}))
        return pd.concat(out) if out else pd.DataFrame({"node": [], "links": [], "least": []}, dtype="int64")

    linked = stage(placed.groupBy("task").applyInPandas(link, "node bigint, links bigint, least bigint"), "links")
    found = (distinct.select("label", "vector", "node", "copies")
             .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(components(linked, "node", "least"), "node", "left")
             .select(F.struct("label", "vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (typed.join(found, F.struct("label", "vector") == F.col("same"), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all rows of the embeddings table."""
    return similar_embeddings(read_table(spark, data_dir, "embeddings"))
