"""Personal data in texts: direct identifiers, and terms that give them away.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found
by their form. Removing them is not enough when a word near one is known from
elsewhere to go with it. How much a term t tells about an identifier e is the
pointwise mutual information log2(p(e|t) / p(e)), here as a share of all there
is to know, log2(1 / p(e)). Terms above one threshold are generalised, above a
higher one removed, wherever they stand: far from the identifier or in a text
without it they disclose it all the same.

Probabilities come from the whole corpus and are all shares of its different
texts, so copies of a document change none of them. A passage that many texts
share counts in each. A term must stand near an identifier in several texts
before it counts as evidence at all.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.llm.membership import bit_map, may_hold
from chainyard.llm.texts import PieceNumbers, releasing, text_slices, unused_name
from chainyard.sources.feeds import read_table
from chainyard.sources.staging import stage

KINDS = ("email", "ip", "card", "phone")
#: Spans that the corpus statistics add, after the direct kinds.
TERM_KINDS = ("term", "revealing_term")
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]",
          "revealing_term": ""}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits, so the look-behind only saves time on long runs.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")

CONTEXT_CHARS = 100
LEAST_TEXTS = 3
GENERALISE_AT = 0.8
REMOVE_AT = 0.95


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ so that long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def direct_spans(text: str) -> list[tuple[int, int, int]]:
    """Direct identifiers as (start, number of the kind, end), in that order."""
    found = [(s, 0, e) for s, e in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def nearby_terms(text: str, spans: list[tuple[int, int, int]]) -> set[tuple[int, int | None]]:
    """Hashes of each identifier and of every word within its reach; each identifier also comes once with None."""
    found = set()
    for start, kind, end in spans:
        entity = _hash(f"{KINDS[kind]}:{text[start:end].lower()}")
        found.add((entity, None))
        low, high = max(0, start - CONTEXT_CHARS), min(len(text), end + CONTEXT_CHARS)
        for m in _WORD.finditer(text, low, high):
            a, b = m.span()
            cut = a == low > 0 and text[a - 1].isalpha() or b == high < len(text) and text[b].isalpha()
            if not cut and not any(a < e and s < b for s, _, e in spans):
                found.add((entity, _hash(m[0].lower())))
    return found


FOUND_SCHEMA = ("doc_id bigint, text_hash bigint, spans array<struct<start:int,kind:int,end:int>>, "
                "near array<struct<entity:bigint,term:bigint>>")


def _hashed(docs: DataFrame, key: str, text: str) -> DataFrame:
    whole = F.col(text).cast("string")
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(whole).alias("text_hash"), whole.alias("text"))


def find_direct(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Direct identifiers of every whole text and the terms near them, one row per document."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    near = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.int64())]))

    @releasing
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            spans = [direct_spans(t) for t in texts]
            terms = [nearby_terms(t, s) if s else [] for t, s in zip(texts, spans)]
            named = lambda kind, lists: pa.array(
                [[dict(zip([f.name for f in kind.value_type], x)) for x in each] for each in lists], kind)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"), named(span, spans), named(near, terms)],
                names=["doc_id", "text_hash", "spans", "near"])

    return _hashed(docs, key, text).mapInArrow(find, FOUND_SCHEMA)


class TermFinder:
    """Words of a text whose hash ``wanted`` may hold; each distinct piece between white space is read once."""

    def __init__(self, wanted: np.ndarray):
        self.wanted = wanted
        self.known, self.words = PieceNumbers(), []

    def __call__(self, text: str) -> dict[str, int]:
        """The words as written, with their hashes in lower case."""
        if len(self.known) > 1_000_000:
            self.known, self.words = PieceNumbers(), []
        pieces = {self.known[p] for p in text.split()}
        new, self.known.new = self.known.new, []
        if new:
            words = [_WORD.findall(p) for p in new]
            hashes = np.fromiter((_hash(w.lower()) for ws in words for w in ws), np.int64)
            found = zip(hashes.tolist(), may_hold(self.wanted, hashes).tolist())
            self.words += [[(w, h) for w, (h, held) in [(w, next(found)) for w in ws] if held] for ws in words]
        return dict(chain.from_iterable(map(self.words.__getitem__, pieces)))


def count_terms(docs: DataFrame, wanted: np.ndarray, repeated: np.ndarray, text: str = "text") -> DataFrame:
    """In how many different texts each term occurs, for terms that ``wanted`` may hold: ``term, texts``.

    ``repeated`` holds the hashes of texts that several documents have. Their
    terms are passed on by text, to be counted once; all others are added up on
    the spot.
    """
    schema = pa.schema([("text_hash", pa.int64()), ("terms", pa.list_(pa.int64())), ("texts", pa.int64())])

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, totals = TermFinder(wanted), Counter()

        def added_up() -> pa.RecordBatch:
            single = pa.ListArray.from_arrays(np.arange(len(totals) + 1, dtype=np.int32), pa.array(list(totals), pa.int64()))
            return pa.RecordBatch.from_arrays([pa.nulls(len(totals), pa.int64()), single, pa.array(list(totals.values()), pa.int64())],
                                              schema=schema)

        for rows, texts in text_slices(batches):
            hashes, copies = rows.column("text_hash").to_numpy(), {}
            for t, number, copied in zip(texts, hashes.tolist(), may_hold(repeated, hashes).tolist()):
                if not copied:
                    totals.update(set(find(t).values()))
                elif number not in copies:
                    copies[number] = list(set(find(t).values()))
            yield pa.RecordBatch.from_arrays([pa.array(list(copies), pa.int64()), pa.array(list(copies.values()), pa.list_(pa.int64())),
                                              pa.array([1] * len(copies), pa.int64())], schema=schema)
            if len(totals) > 1_000_000:
                yield added_up()
                totals = Counter()
        yield added_up()

    counted = stage(docs.select(F.xxhash64(F.col(text).cast("string")).alias("text_hash"), F.col(text).cast("string").alias("text"))
                    .mapInArrow(count, "text_hash bigint, terms array<bigint>, texts bigint"), "term-counts")
    once = counted.where("text_hash IS NULL").unionByName(counted.where("text_hash IS NOT NULL").dropDuplicates(["text_hash"]))
    return once.select(F.explode("terms").alias("term"), "texts").groupBy("term").agg(F.sum("texts").alias("texts"))


def revealing_pairs(docs: DataFrame, found: DataFrame, text: str = "text", least_texts: int = LEAST_TEXTS,
                    generalise_at: float = GENERALISE_AT, remove_at: float = REMOVE_AT) -> DataFrame:
    """Identifiers and the terms that disclose them: ``entity, term, kind`` (a position in the kinds of span)."""
    near = found.select("text_hash", F.explode("near").alias("n")).select("text_hash", "n.entity", "n.term").distinct()
    counts = stage(near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"))
                   .where(F.col("term").isNull() | (F.col("together") >= least_texts)), "term-pairs")
    pairs = counts.where("term IS NOT NULL")
    entities = counts.where("term IS NULL").select("entity", F.col("together").alias("mentions"))
    copies = found.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n"))
    terms = count_terms(docs, bit_map(pairs, "term"), bit_map(copies.where("n > 1"), "text_hash"), text)
    total = copies.count()
    known = -F.log2(F.col("mentions") / F.lit(float(max(total, 1))))
    told = known + F.log2(F.least(F.lit(1.0), F.col("together") / F.col("texts")))
    share = F.when(known > 0, told / known).otherwise(0.0)
    return (pairs.join(entities, "entity").join(terms, "term").withColumn("share", share)
            .where(F.col("share") >= generalise_at)
            .select("entity", "term", F.when(F.col("share") >= remove_at, len(KINDS) + 1).otherwise(len(KINDS)).alias("kind")))


def find_terms(docs: DataFrame, wanted: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place of the terms that ``wanted`` may hold, outside direct identifiers: ``doc_id, text_hash, term, start, end``."""
    @releasing
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = TermFinder(wanted)
        for rows, texts in text_slices(batches):
            owner, places = [], []
            for i, t in enumerate(texts):
                words = terms(t)
                if not words:
                    continue
                spans, at, covered = direct_spans(t), 0, 0
                for m in _WORD.finditer(t):
                    if m[0] in words:
                        a, b = m.span()
                        while at < len(spans) and spans[at][0] < b:
                            covered = max(covered, spans[at][2])
                            at += 1
                        if covered <= a:
                            owner.append(i)
                            places.append((words[m[0]], a, b))
            found = rows.select(["doc_id", "text_hash"]).take(pa.array(owner, pa.int64()))
            term, start, end = zip(*places) if places else ((), (), ())
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(term, pa.int64()), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                                             names=["doc_id", "text_hash", "term", "start", "end"])

    return _hashed(docs, key, text).mapInArrow(find, "doc_id bigint, text_hash bigint, term bigint, start int, end int")


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", **thresholds) -> DataFrame:
    """All spans of every document: ``doc_id, text_hash, direct, spans``.

    ``direct`` and ``spans`` (which adds the revealing terms, in all texts) are
    arrays of (start, kind, end) in that order, in code points, end exclusive. NULL and
    empty texts have none.
    """
    found = stage(find_direct(docs, key, text), "identifiers")
    terms = stage(revealing_pairs(docs, found, text, **thresholds).groupBy("term").agg(F.max("kind").cast("int").alias("kind")),
                  "revealing-terms")
    added = (find_terms(docs, bit_map(terms, "term"), key, text).join(terms, "term")
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.collect_set(F.struct("start", "kind", "end")).alias("added")))
    rows = found.join(added, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return rows.select("doc_id", "text_hash", F.col("spans").alias("direct"), F.when(
        F.col("added").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "added"))).alias("spans"))


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text", **thresholds) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by labels, and revealing terms generalised or removed.

    All columns and rows stay. NULL texts stay NULL. Where spans overlap, the
    first one's label stands for all of them.
    """
    found = unused_name("found", docs)
    spans = (personal_spans(docs, key, text, **thresholds).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
             .select(F.struct("doc_id", "text_hash", "spans").alias(found)))

    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else _replaced(t, s) for t, s in zip(texts, spans)], dtype=object)

    joined = docs.join(spans, F.col(key).cast("long").eqNullSafe(F.col(f"{found}.doc_id"))
                       & (F.xxhash64(F.col(text).cast("string")) == F.col(f"{found}.text_hash")), "left")
    return joined.withColumn(text, replace(F.col(text), F.col(f"{found}.spans"))).select([F.col(f"`{c}`") for c in docs.columns])


def _replaced(text: str, spans) -> str:
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at:s["start"]], LABELS[(KINDS + TERM_KINDS)[s["kind"]]]]
        at = max(at, s["end"])
    return "".join([*out, text[at:]])


def _joined(spans):
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS + TERM_KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per direct kind, a digest of the direct spans, and all spans."""
    spans = personal_spans(read_table(spark, data_dir, "documents"))
    kinds = F.col("direct.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(_joined(F.col("direct")), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
