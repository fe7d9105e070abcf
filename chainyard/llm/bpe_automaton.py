"""Byte-pair encoding by a finite automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair merging
produces. It starts with one state per symbol and an arc for every symbol. Each
merge (a, b) -> c, in order, adds one gadget:

- a new state c, a copy of state b as it is now;
- an arc c wherever there is an arc a;
- no more arc b out of state a.

States are never copied in full. A copy refers to its source and the merge at
which it was made, so the gadgets take memory in proportion to the merges, and
an arc is looked up through these references once and then kept in a table.
Encoding walks a word from left to right: after every symbol exactly one arc
leads to the state that the text so far ends in. Decoding emits arc labels.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.llm.texts import listed, PieceEncoder, releasing, split_at_spaces, text_slices, tokenizer_file
from chainyard.sources.feeds import read_table


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(sorted(set(range(256)) - set(plain)))}


class BpeAutomaton:
    """Automaton of a ``tokenizers`` BPE file whose model has no unknown token, dropout or byte fallback."""

    MOST_ARCS = 2_000_000
    MOST_WORDS = 500_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.labels = {i: t for t, i in model["vocab"].items()} | {a["id"]: a["content"] for a in spec["added_tokens"]}
        special = [re.escape(a["content"]) for a in spec["added_tokens"]]
        self.added = {a["content"]: a["id"] for a in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(special) + ")") if special else None
        library = Tokenizer.from_file(path)
        split, letters = spec["pre_tokenizer"]["pretokenizers"]
        if not (split["behavior"] == "Removed" and split["invert"] and letters["type"] == "ByteLevel"
                and spec["normalizer"]["normalizers"][-1]["type"] == "Lowercase"):
            raise ValueError("this vocabulary file splits words in a way that is not supported")
        self.normalize = library.normalizer.normalize_str
        self.words_of = regex.compile(split["pattern"]["Regex"]).findall
        self.letter_of = _byte_letters()
        self._compile(model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])

    def _compile(self, vocab: dict[str, int], merges: list[list[str]]) -> None:
        self.removed: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # state -> merge number, arc it extends, state it copies
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}
        made_from = {a + b for a, b in merges}
        self.tokens = {t: i for t, i in vocab.items() if t not in made_from}
        for number, (a, b) in enumerate(merges):
            first, second, joined = vocab.get(a), vocab.get(b), vocab.get(a + b)
            # Without the path a, b there is nothing to merge, and the token never appears.
            if a in self.tokens and b in self.tokens and self._arc_at(first, second, number):
                self.removed[first, second] = number
                self.made.setdefault(joined, (number, first, second))
                self.tokens[a + b] = joined
        whole = {t.removesuffix(self.suffix) for t in self.tokens}
        self.starts = {t[:n]: -1 for t in whole for n in range(1, len(t) + 1)}
        self.starts |= self.tokens

    def _arc_at(self, state: int, label: int, when: int) -> bool:
        """Whether ``state`` has an arc ``label`` before merge number ``when``."""
        while True:
            gone = self.removed.get((state, label))
            if gone is not None and gone < when:
                return False
            state_made, label_made = self.made.get(state), self.made.get(label)
            if state_made is None and label_made is None:
                return True
            if state == label:  # the copy is older than its own arc, and was made before the gadget's removal
                when, label, state = label_made
            elif state_made is None or label_made is not None and label_made[0] > state_made[0]:
                when, label = label_made[0] + 1, label_made[1]
            else:
                when, state = state_made[0], state_made[2]

    def has_arc(self, state: int, label: int) -> bool:
        key = (state, label)
        found = self.arcs.get(key)
        if found is None:
            if len(self.arcs) >= self.MOST_ARCS:
                self.arcs.clear()
            found = self.arcs[key] = self._arc_at(state, label, 1 << 60)
        return found

    def _out(self, word: str, begin: int) -> list[tuple[int, int]]:
        """Labels that spell the word on from ``begin``, as (end, label), shortest first."""
        out, n, labels = [], len(word), self.starts
        for end in range(begin + 1, n):
            label = labels.get(word[begin:end])
            if label is None:
                return out
            if label >= 0:
                out.append((end, label))
        last = self.tokens.get(word[begin:] + self.suffix)
        return out if last is None else [*out, (n, last)]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-split word, given in the vocabulary's own letters.

        A beginning of the word leads to one state at most, so a place that
        was left as a dead end is never entered again.
        """
        n, at, state = len(word), 0, -1
        path: list[tuple[int, int]] = []
        open_ = {0: self._out(word, 0)}
        while at < n:
            out = open_[at]
            while out:
                end, label = out.pop()
                if end not in open_ and (state < 0 or self.has_arc(state, label)):
                    path.append((at, state))
                    at, state = end, label
                    open_[at] = self._out(word, at) if at < n else []
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
                at, state = path.pop()
        return [label for _, label in path[1:]] + [state] if n else []

    def encode(self, text: str) -> list[int]:
        """Ids of a text, as the library gives them without added special tokens."""
        ids: list[int] = []
        for part in self.special.split(text) if self.special and "<" in text else [text]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                for word in self.words_of(part.lower() if part.isascii() else self.normalize(part)):
                    known = self.words.get(word)
                    if known is None:
                        if len(self.words) >= self.MOST_WORDS:
                            self.words.clear()
                        letters = word.encode().decode("latin-1").translate(self.letter_of)
                        known = self.words[word] = self.encode_word(letters)
                    ids += known
        return ids

    def decode(self, ids) -> str:
        """Arc labels of a path, a space between them, as a file without a decoder has it."""
        return " ".join([self.labels[int(i)] for i in ids])


def encode_documents(docs: DataFrame, path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` as an array column; NULL and empty texts get an empty array.

    ``path`` is a vocabulary file that every worker can read. An input column
    named as ``into`` is replaced.
    """
    docs = docs.drop(into)
    schema = docs.select("*", F.array().cast("array<int>").alias(into)).schema

    @releasing
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(_piecewise(BpeAutomaton(path)), split_at_spaces)
        for rows, texts in text_slices(batches, text):
            ids, at = encoder(texts)
            column = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*rows.columns, column], names=[*rows.schema.names, into])

    return docs.mapInArrow(encode, schema)


def _piecewise(automaton: BpeAutomaton):
    return lambda pieces: listed([automaton.encode(p) for p in pieces])


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json",
                           folder: str | None = None) -> DataFrame:
    """Encode and decode every whole document; digests of its ids and of its decoded text."""
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    @releasing
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = BpeAutomaton(tokenizer_file(tokenizer, folder))
        encoder = PieceEncoder(_piecewise(automaton), split_at_spaces)
        labels = [automaton.labels.get(i, "") for i in range(max(automaton.labels) + 1)]
        numbers = [str(i) for i in range(len(labels))]
        sha = lambda words: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for rows, texts in text_slices(batches):
            ids, at = encoder(texts)
            each = [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(at)), pa.array([sha([numbers[i] for i in x]) for x in each]),
                 pa.array([sha([labels[i] for i in x]) for x in each])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, data_dir, "documents").select("doc_id", "text").mapInArrow(digests, schema)
