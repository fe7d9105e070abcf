"""Document quality by a factorisation machine.

A document is a vector of hashed word counts, structure statistics of its text
and its metadata. The machine scores single features and all their pairs; the
pair weights are dot products of short vectors, so that the sum over all pairs
equals half of (sum of v x)^2 - sum of (v x)^2 and takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.llm.texts import PieceNumbers, releasing, text_slices
from chainyard.sources.feeds import read_table

WORD_BUCKETS = 1024
#: Labelled rows that the machine is fitted on at most; they fit in the memory of one process.
FIT_ROWS = 20_000
ACCEPT_AT = 0.3
FOLDS = 5

_CLASSES = np.zeros((256, 7), np.float32)
_CLASSES[ord("A"): ord("Z") + 1, 0] = 1
_CLASSES[ord("a"): ord("z") + 1, 1] = 1
_CLASSES[ord("0"): ord("9") + 1, 2] = 1
_CLASSES[[ord(c) for c in " \t\r"], 3] = 1
_CLASSES[ord("\n"), 4] = 1
_CLASSES[[ord(c) for c in ".,;:?'\"-"], 5] = 1
_CLASSES[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"], 6] = 1


class Featurizer:
    """Feature rows of texts: structure and metadata first, then hashed words."""

    STATISTICS = 15

    def __init__(self):
        self._reset()

    def _reset(self) -> None:
        self.known, self.buckets = PieceNumbers(), np.zeros(0, np.int64)

    def __call__(self, texts: list[str], n_chars: list[int | None]) -> np.ndarray:
        if len(self.known) > 1_000_000:
            self._reset()
        rows = np.zeros((len(texts), self.STATISTICS + WORD_BUCKETS), np.float32)
        words = [t.split() for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        numbers = self.known.numbers([w for ws in words for w in ws])
        new, self.known.new = self.known.new, []
        self.buckets = np.concatenate([self.buckets, np.fromiter(
            (xxhash.xxh32_intdigest(w.lower().strip(".,;:!?\"'")) % WORD_BUCKETS for w in new), np.int64, len(new))])
        owner = np.repeat(np.arange(len(texts)), counts)
        hashed = np.bincount(owner * WORD_BUCKETS + self.buckets[numbers], minlength=len(texts) * WORD_BUCKETS)
        hashed = np.log1p(hashed.reshape(len(texts), WORD_BUCKETS)).astype(np.float32)
        rows[:, self.STATISTICS:] = hashed / np.maximum(1e-9, np.linalg.norm(hashed, axis=1, keepdims=True))
        distinct = np.bincount(np.unique(owner * len(self.known) + numbers) // max(1, len(self.known)),
                               minlength=len(texts))
        runs = np.bincount(owner[1:][(numbers[1:] == numbers[:-1]) & (owner[1:] == owner[:-1])], minlength=len(texts))
        for i, text in enumerate(texts):
            data = text.encode()
            size = max(1, len(data))
            lines = text.split("\n")
            rows[i, :7] = np.bincount(np.frombuffer(data, np.uint8), minlength=256).astype(np.float32) @ _CLASSES / size
            rows[i, 7:12] = (np.log1p(len(text)), len(text) / max(1, counts[i]), len(set(lines)) / len(lines),
                             np.log1p(len(lines)), np.log1p(len(text) if n_chars[i] is None else max(0, n_chars[i])))
        rows[:, 12] = distinct / np.maximum(1, counts)
        rows[:, 13] = runs / np.maximum(1, counts)
        rows[:, 14] = counts == 0
        return rows


@dataclass
class FactorisationMachine:
    """Scores ``x`` with bias, weights and one short vector per feature."""

    shift: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.shift) * self.scale, -8, 8)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for scaled rows."""
        return self.bias + x @ self.weights + 0.5 * ((x @ self.vectors) ** 2 - x ** 2 @ self.vectors ** 2).sum(1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.scaled(x)).astype(float), -50, 50)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rank: int = 8, steps: int = 1500, batch: int = 512, rate: float = 0.01,
            penalty: float = 1e-4, seed: int = 7) -> "FactorisationMachine":
        """Minimise logistic loss with Adam over random batches; without rows every score is one half."""
        n, d = x.shape
        dense = Featurizer.STATISTICS
        shift, scale = np.zeros(d, np.float32), np.full(d, 4.0, np.float32)
        if n:
            shift[:dense] = x[:, :dense].mean(0)
            scale[:dense] = 1 / np.maximum(x[:, :dense].std(0), 1e-3)
        random = np.random.default_rng(seed)
        model = cls(shift, scale, 0.0, np.zeros(d, np.float32), random.normal(0, 0.01, (d, rank)).astype(np.float32))
        if not n:
            model.vectors[:] = 0
            return model
        x = model.scaled(x)
        prior = (y.sum() + 1) / (n + 2)
        model.bias = float(np.log(prior / (1 - prior)))
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1), model.weights, model.vectors)]
        for step in range(1, steps + 1):
            rows = random.integers(0, n, min(batch, n))
            xb = x[rows]
            error = ((1 / (1 + np.exp(-np.clip(model.margin(xb), -50, 50))) - y[rows]) / len(rows)).astype(np.float32)
            inner = xb @ model.vectors
            slopes = (np.array([error.sum()]), xb.T @ error + penalty * model.weights,
                      xb.T @ (error[:, None] * inner) - (xb ** 2).T @ error[:, None] * model.vectors
                      + penalty * model.vectors)
            now = rate * (1 - step / (steps + 1))
            moves = []
            for (first, second), slope in zip(moments, slopes):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                moves.append(now * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8))
            model.bias -= float(moves[0][0])
            model.weights -= moves[1]
            model.vectors -= moves[2]
        return model


def held_out(key) -> F.Column:
    """The fold that learning never sees: checksum of the id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(key.cast("string")) % FOLDS == 0, F.lit(False))


def _input(docs: DataFrame, key: str, text: str, *more) -> DataFrame:
    size = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"), size.alias("n_chars"), *more)


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                most_rows: int = FIT_ROWS) -> FactorisationMachine:
    """Fit on labelled documents outside the held-out fold.

    Of more than ``most_rows`` labelled rows, those with the smallest hash of
    their id are taken, so the choice does not depend on how rows are stored.
    NULL labels and ids are left out; a repeated id counts once.
    """
    chosen = (labels.select(F.col(key).alias("_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("label").isNotNull() & F.col("_id").isNotNull() & ~held_out(F.col("_id")))
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(most_rows))
    # At most ``most_rows`` pairs of numbers.
    rows = _input(docs, key, text).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id")

    @releasing
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurize = Featurizer()
        for part, texts in text_slices(batches):
            x = featurize(texts, part.column("n_chars").to_pylist()).astype("<f2")
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column("label"), pa.array([r.tobytes() for r in x])],
                                             names=["doc_id", "label", "x"])

    found = rows.mapInArrow(features, "doc_id bigint, label int, x binary")
    found = found.groupBy("doc_id").agg(F.max(F.struct("label", "x")).alias("row")).select("doc_id", "row.*").toArrow()
    found = found.sort_by("doc_id")
    width = Featurizer.STATISTICS + WORD_BUCKETS
    x = np.frombuffer(b"".join(found.column("x").to_pylist()), "<f2").astype(np.float32).reshape(-1, width)
    return FactorisationMachine.fit(x, (found.column("label").to_numpy() > 0).astype(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; NULL and empty texts are scored as empty."""
    @releasing
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurize = Featurizer()
        for part, texts in text_slices(batches):
            p = model.probability(featurize(texts, part.column("n_chars").to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column("held_out"), pa.array(p)],
                                             names=["doc_id", "held_out", "score"])

    scored = _input(docs, key, text, held_out(F.col(key)).alias("held_out")).mapInArrow(
        score, "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_AT).cast("int"))


def keep_good(docs: DataFrame, model: FactorisationMachine, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model accepts, with all their columns."""
    names = docs.columns
    size = names.index("n_chars") if "n_chars" in names else None

    @releasing
    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurize = Featurizer()
        for part, texts in text_slices(batches, text):
            sizes = [None] * len(texts) if size is None else part.column(size).to_pylist()
            yield part.filter(pa.array(model.probability(featurize(texts, sizes)) >= ACCEPT_AT))

    return docs.mapInArrow(accept, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    return score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
