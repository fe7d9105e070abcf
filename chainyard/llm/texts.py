"""Reading text columns in bounded slices, and work done once per distinct word.

Most words of a corpus repeat. The helpers here number the distinct pieces of
many texts, so that tokenizing or hashing runs once per piece and the rest is
array indexing. All tables are bounded and rebuilt when full, so a worker's
memory does not grow with the corpus.
"""

from __future__ import annotations

import ctypes
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` over a task's batches, giving freed memory back to the system when the task ends.

    Spark keeps Python workers for later tasks, and the C library keeps what they
    freed; over several stages an executor would hold the peak of each.
    """
    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of glibc
        if trim:
            trim(0)

    return run


def unused_name(name: str, *frames) -> str:
    """``name``, or the first of ``name_1``, ``name_2``... that no column of the frames has, whatever its case."""
    taken = {column.lower() for frame in frames for column in frame.columns}
    return next(n for n in (name, *(f"{name}_{i}" for i in range(1, len(taken) + 2))) if n.lower() not in taken)


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text",
                most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut record batches where their texts pass ``most`` bytes; NULL texts come as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text)
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            part = batch.slice(at, to - at)
            yield part, [x or "" for x in part.column(text).to_pylist()]
            at = to


class PieceNumbers(dict):
    """Numbers distinct strings in order of first sight; ``new`` lists those not yet collected."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number

    def numbers(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated index ranges ``start, start+1, ...`` of the given lengths."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


#: Separators that Python counts as white space and Unicode's property does not.
_PYTHON_ONLY_SPACE = re.compile("[\x1c-\x1f]")


def split_at_spaces(text: str) -> list[str]:
    """Pieces between white space, for tokenizers that drop white space."""
    return text.split(" ") if _PYTHON_ONLY_SPACE.search(text) else text.split()


def split_before_words(text: str) -> list[str]:
    """Pieces that begin with the space before a word, for byte-level tokenizers.

    Such a tokenizer never joins a space that precedes a word to what stands
    before it, so the pieces can be encoded one by one.
    """
    first, *rest = _SPACE_BEFORE_WORD.split(text)
    return [first, *[" " + x for x in rest]]


class PieceEncoder:
    """Token ids of whole texts, with each distinct piece encoded once.

    ``encode`` gives the ids of a list of pieces in a row, and how many each has.
    When the table of known pieces holds ``most_pieces`` or ``most_chars``, its
    first half stays: frequent pieces are met early.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], split: Callable[[str], list[str]],
                 most_pieces: int = 800_000, most_chars: int = 32 << 20):
        self.encode, self.split = encode, split
        self.most_pieces, self.most_chars = most_pieces, most_chars
        self.known, self.chars = PieceNumbers(), 0
        self.starts, self.lengths, self.ids = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32))

    def _forget(self) -> None:
        half = len(self.known) // 2 if self.chars <= self.most_chars else 0
        kept = list(islice(self.known, half))
        self.known = PieceNumbers()
        self.known.update(zip(kept, range(half)))
        self.chars = sum(map(len, kept))
        self.starts, self.lengths = self.starts[:half], self.lengths[:half]
        self.ids = self.ids[:int(self.lengths.sum())]

    def _learn(self) -> None:
        new, self.known.new = self.known.new, []
        if not new:
            return
        parts = [self.encode(new[at: at + LEARN_PIECES]) for at in range(0, len(new), LEARN_PIECES)]
        ids, lengths = (np.concatenate(x) for x in zip(*parts))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.chars += sum(map(len, new))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and the position where each text's ids begin (one more at the end)."""
        if len(self.known) > self.most_pieces or self.chars > self.most_chars:
            self._forget()
        pieces: list[str] = []
        ends = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            pieces += self.split(text)
            ends[i + 1] = len(pieces)
        numbers = self.known.numbers(pieces)
        self._learn()
        lengths = self.lengths[numbers]
        ids = self.ids[ranges(self.starts[numbers], lengths)]
        return ids, np.concatenate([[0], np.cumsum(lengths)])[ends]


LEARN_PIECES = 20_000


def listed(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids in a row and the number of each piece, from one list per piece."""
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter((i for piece in encoded for i in piece), np.uint32, int(lengths.sum())), lengths


def library_encoder(path: str, split: Callable[[str], list[str]]) -> PieceEncoder:
    """Encoder over a ``tokenizers`` file, without special tokens, truncation or padding.

    Pieces are encoded many at a time with the file's own special token between
    them: the library encodes what stands between special tokens separately.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
    between, mark = next(iter(special.items()))

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if any(token in piece for piece in pieces for token in special if token[0] in piece):
            return listed([ids_of(piece).tolist() for piece in pieces])
        ids = ids_of(between.join(pieces))
        marks = np.flatnonzero(ids == mark)
        return ids[ids != mark], np.diff(marks, prepend=-1, append=len(ids)) - 1

    return PieceEncoder(encode, split)


#: How the byte-level vocabulary files split texts.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every id of a byte-level ``tokenizers`` file; none for its special tokens."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    # Such files write bytes as characters: visible Latin-1 ones as themselves, the others in order from U+0100.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(visible)))}
    vocabulary, special = file["model"]["vocab"], {token["id"] for token in file["added_tokens"]}
    tokens = [b""] * (max([*vocabulary.values(), *special]) + 1)
    for token, number in vocabulary.items():
        if number not in special:
            tokens[number] = bytes(map(byte.__getitem__, token))
    return tokens


def byte_level_encoder(path: str, special_tokens: bool = False) -> PieceEncoder:
    """Encoder with the ids of a byte-level ``tokenizers`` file, through ``tiktoken``, which is several times faster.

    The end-of-text token's name inside a text gives its id with
    ``special_tokens``, and is plain text otherwise.
    """
    import tiktoken

    tokens = byte_level_tokens(path)
    encoding = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_WORDS, special_tokens={END_OF_TEXT: len(tokens) - 1},
                                 mergeable_ranks={token: number for number, token in enumerate(tokens) if token})
    mark = len(tokens) - 1
    one = (lambda piece: encoding.encode(piece, allowed_special="all")) if special_tokens else encoding.encode_ordinary

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if any(END_OF_TEXT in piece for piece in pieces):
            return listed([one(piece) for piece in pieces])
        ids = np.array(encoding.encode(END_OF_TEXT.join(pieces), allowed_special="all"), np.uint32)
        marks = np.flatnonzero(ids == mark)
        return ids[ids != mark], np.diff(marks, prepend=-1, append=len(ids)) - 1

    return PieceEncoder(encode, split_before_words)
