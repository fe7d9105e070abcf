"""Where two tokenizers cut the same text alike, and which of their tokens end together.

A batch of documents is merged in lockstep: one state vector holds, per document,
a pointer into its tokens of tokenizer A and one into those of B. Each step
advances every document whose A token ends first, every one whose B token ends
first, and where both end together links the two tokens and cuts the text there.
Finished documents leave the vector. Long documents enter as several runs that
begin at shared ends, so no step is spent on one document alone.

Two tokens can only end together if one's bytes end with the other's. That
bounds the id pairs that a corpus can link by the size of the vocabularies, and
their corpus-wide counts fit in one array that every task may hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.llm.texts import byte_level_encoder, byte_level_tokens, ranges, releasing, text_slices, tokenizer_file
from chainyard.sources.feeds import read_table
from chainyard.sources.staging import stage

#: Tokens of A after which a document may go on as another run.
RUN_TOKENS = 128
SLICE_BYTES = 2 << 20


def piece_tokens(path: str) -> list[bytes]:
    """The bytes of every id of a ``sentencepiece`` model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]


class LinkNumbers:
    """Numbers all pairs of an A and a B id whose tokens can end together, in ascending order of ``a * len(b) + b``."""

    def __init__(self, a: list[bytes], b: list[bytes]):
        self.width = len(b)
        found = [self._suffixes(a, b, lambda x, y: x * self.width + y), self._suffixes(b, a, lambda x, y: y * self.width + x)]
        self.pairs = np.unique(np.array(sum(found, []), np.int64))

    @staticmethod
    def _suffixes(longer: list[bytes], shorter: list[bytes], pair) -> list[int]:
        by_bytes: dict[bytes, list[int]] = {}
        for number, token in enumerate(shorter):
            by_bytes.setdefault(token, []).append(number)
        return [pair(number, other) for number, token in enumerate(longer) for at in range(len(token))
                for other in by_bytes.get(token[at:], ())]

    def numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.pairs, a.astype(np.int64) * self.width + b)


def run_starts(ends_a: np.ndarray, ends_b: np.ndarray, tokens: int = RUN_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Token positions in A and B, about ``tokens`` apart in A, before which both have ended together."""
    at = np.arange(tokens, len(ends_a), tokens)
    other = np.searchsorted(ends_b, ends_a[at - 1])
    shared = ends_b[np.minimum(other, len(ends_b) - 1)] == ends_a[at - 1]
    return np.concatenate([[0], at[shared]]), np.concatenate([[0], other[shared] + 1])


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray, stops_a: np.ndarray,
             stops_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the A and B tokens that end together, in text order.

    ``ends_*`` are the byte offsets where tokens end, all documents in a row;
    every run of tokens ``starts_*`` to ``stops_*`` covers the same bytes.
    """
    live = (starts_a < stops_a) & (starts_b < stops_b)
    a, b, stop_a, stop_b = (x[live].astype(np.int64) for x in (starts_a, starts_b, stops_a, stops_b))
    found_a, found_b = [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        found_a.append(a[together])
        found_b.append(b[together])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = (a < stop_a) & (b < stop_b)
        if not going.all():
            a, b, stop_a, stop_b = a[going], b[going], stop_a[going], stop_b[going]
    links_a = np.concatenate(found_a) if found_a else np.zeros(0, np.int64)
    links_b = np.concatenate(found_b) if found_b else np.zeros(0, np.int64)
    order = np.argsort(links_a, kind="stable")
    return links_a[order], links_b[order]


class Aligner:
    """Aligns texts as two vocabulary files cut them; a space is put before each text."""

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece

        self.tokens_a, self.tokens_b = byte_level_tokens(path_a), piece_tokens(path_b)
        self.encode_a = byte_level_encoder(path_a)
        self.encode_b = sentencepiece.SentencePieceProcessor(model_file=path_b).encode
        self.bytes_a, self.bytes_b = (np.array([len(t) for t in tokens], np.int64) for tokens in (self.tokens_a, self.tokens_b))
        self.links = LinkNumbers(self.tokens_a, self.tokens_b)
        # Decimal ids with what follows them: another id of their group, the group's B side, or the next group.
        sizes = range(max(len(self.tokens_a), len(self.tokens_b)))
        self.written = np.array([f"{i}{after}".encode() for after in ",|;" for i in sizes], object)
        self.after = {after: n * len(sizes) for n, after in enumerate(",|;")}

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and B in a row and their number per text, 0 where their bytes do not give the text back."""
        ids_a, at = self.encode_a([" " + text for text in texts])
        kept_a, kept_b, sizes = [], [], np.zeros((2, len(texts)), np.int64)
        for i, (text, b) in enumerate(zip(texts, self.encode_b(texts, num_threads=1))):
            whole, a = b" " + text.encode(), ids_a[at[i]:at[i + 1]]
            if (text and self.bytes_a[a].sum() == len(whole) and b"".join(map(self.tokens_b.__getitem__, b)) == whole
                    and b"".join(map(self.tokens_a.__getitem__, a.tolist())) == whole):
                kept_a.append(a)
                kept_b.append(np.array(b, np.int64))
                sizes[:, i] = len(a), len(b)
        none = [np.zeros(0, np.int64)]
        return np.concatenate(kept_a or none).astype(np.int64), np.concatenate(kept_b or none), *sizes

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Per text: tokens of A, tokens of B, links and the digest of its groups; and the numbers of all linked pairs."""
        a, b, n_a, n_b = self._ids(texts)
        to_a, to_b = np.cumsum(n_a), np.cumsum(n_b)
        ends_a, ends_b = np.cumsum(self.bytes_a[a]), np.cumsum(self.bytes_b[b])
        starts = [(to_a[i] - n_a[i] + x, to_b[i] - n_b[i] + y) for i in np.flatnonzero(n_a) for x, y in [
            run_starts(ends_a[to_a[i] - n_a[i]:to_a[i]], ends_b[to_b[i] - n_b[i]:to_b[i]])]]
        if not starts:
            return n_a, n_b, np.zeros(len(texts), np.int64), np.zeros(0, np.int64), [""] * len(texts)
        # Documents follow each other without a gap, so a run ends where the next one begins.
        starts_a, starts_b = (np.concatenate(x) for x in zip(*starts))
        linked_a, linked_b = lockstep(ends_a, ends_b, starts_a, starts_b, np.append(starts_a[1:], len(a)), np.append(starts_b[1:], len(b)))
        upto = np.searchsorted(linked_a, to_a)
        return n_a, n_b, np.diff(upto, prepend=0), self.links.numbers(a[linked_a], b[linked_b]), self._digests(
            a, b, linked_a, linked_b, np.concatenate([[0], to_a + to_b]))

    def _digests(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, ends: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
        first = np.cumsum(group_a + group_b) - group_a - group_b
        entries = np.zeros(len(a) + len(b), np.int64)
        a, b = a.copy(), b.copy()
        a[cuts_a] += self.after["|"]
        b[cuts_b] += self.after[";"]
        entries[ranges(first, group_a)] = a
        entries[ranges(first + group_a, group_b)] = b
        return [hashlib.sha256(b"".join(self.written[entries[x:y]].tolist())[:-1]).hexdigest() if y > x else ""
                for x, y in zip(ends[:-1].tolist(), ends[1:].tolist())]


def align_documents(docs: DataFrame, vocabulary_a: str = "byte_bpe_50k.json", vocabulary_b: str = "piece_bpe_32k.model",
                    folder: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment of every whole text between a byte-level and a ``sentencepiece`` vocabulary.

    Returns ``key``, tokens of each side (``n_a``, ``n_b``), groups between shared
    ends, links, ``n_best`` (links to the A id that their B id is linked to most
    often in all documents, ties included), ``count_sum`` (the links' corpus-wide
    counts, added up) and the digest of the groups. Texts that are NULL or empty,
    or that a tokenizer does not give back byte for byte, have no tokens: zeros
    and an empty digest. Repeated rows all stay and all count.
    """
    path_a, path_b = tokenizer_file(vocabulary_a, folder), tokenizer_file(vocabulary_b, folder)

    @releasing
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        seen = np.zeros(len(aligner.links.pairs), np.int64)
        for rows, texts in text_slices(batches, most=SLICE_BYTES):
            n_a, n_b, n_links, links, digests = aligner(texts)
            seen += np.bincount(links, minlength=len(seen))
            at = pa.array(np.concatenate([[0], np.cumsum(n_links)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(n_a), pa.array(n_b), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(at, pa.array(links, pa.int32())), pa.nulls(len(texts), pa.list_(pa.int64()))], names=names)
        # The task's counts come last, in a row of their own.
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, kind_of_key), *(pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.string())),
             pa.array([np.flatnonzero(seen)], pa.list_(pa.int32())), pa.array([seen[seen > 0]], pa.list_(pa.int64()))], names=names)

    from pyspark.sql.pandas.types import to_arrow_type

    kind, kind_of_key = docs.schema[key].dataType.simpleString(), to_arrow_type(docs.schema[key].dataType)
    names = ["key", "n_a", "n_b", "groups_sha256", "links", "counts"]
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    aligned = stage(rows.mapInArrow(align, f"key {kind}, n_a bigint, n_b bigint, groups_sha256 string, links array<int>, "
                                           "counts array<bigint>"), "aligned")
    totals = (aligned.where("counts IS NOT NULL").select(F.explode(F.arrays_zip("links", "counts")).alias("x"))
              .groupBy(F.col("x.links").alias("link")).agg(F.sum("x.counts").alias("n")).toArrow())
    pairs = LinkNumbers(byte_level_tokens(path_a), piece_tokens(path_b))
    count = np.zeros(len(pairs.pairs), np.int64)
    count[totals.column("link").to_numpy()] = totals.column("n").to_numpy()
    highest = np.zeros(pairs.width, np.int64)
    np.maximum.at(highest, pairs.pairs % pairs.width, count)
    corpus = docs.sparkSession.sparkContext.broadcast((count, count == highest[pairs.pairs % pairs.width]))

    @releasing
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, best = corpus.value
        for rows in batches:
            links = rows.column("links")
            at, own = links.offsets.to_numpy(), links.flatten().to_numpy()
            at = at - at[0] if len(at) else at
            sums = [np.concatenate([[0], np.cumsum(x[own])])[at] for x in (best, count)]
            n_links = pa.array(np.diff(at).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), rows.column("n_a"), rows.column("n_b"), n_links, n_links,
                 *(pa.array(np.diff(x).astype(np.int64)) for x in sums), rows.column("groups_sha256")],
                names=[key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.where("counts IS NULL").drop("counts").mapInArrow(
        weigh, f"`{key}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
               "groups_sha256 string")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of all documents between the two vocabularies."""
    return align_documents(read_table(spark, data_dir, "documents"))
