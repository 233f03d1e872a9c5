"""Token ids of whole texts, word by word.

For a tokenizer that drops white space, the ids of a text are those of its words in a row.
So every distinct word is encoded once and kept, and Arrow finds the distinct words of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_CHARS = 18_000_000
BATCH_BYTES = 8_000_000
JOINED_WORDS = 2500
# Put between words that are encoded together, to tell their ids apart.
SEPARATOR = "\x1f"
_ENCODERS: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a tokenizer whose ids never span white space."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.chars = 0
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        rows, at = self._rows(words.dictionary.to_pylist()), words.indices.to_numpy()
        # The kept ids of a few million characters can be counted in 32 bits, which are faster to gather.
        starts, lengths = self.ends[rows], self.ends[rows + 1]
        starts, lengths = starts.astype(np.int32)[at], (lengths - starts).astype(np.int32)[at]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int32)])
        ids = self.ids[np.repeat(starts - ends[:-1].astype(np.int32), lengths) + np.arange(ends[-1], dtype=np.int32)]
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
        return (ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))

    def _rows(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word are kept, after encoding those not seen before."""
        if self.chars > CACHED_CHARS:
            self.clear()
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new = [words[i] for i in missing.tolist()]
            rows[missing] = np.arange(len(self.rows), len(self.rows) + len(new))
            ids, lengths = zip(*self._encode_words(new))
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.chars += sum(map(len, new))
            self.ids = np.concatenate([self.ids, *ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(lengths))])
        return rows

    def _encode_words(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of the words, a few thousand at a time, and how many each word has.

        The words of a step go to the tokenizer as one text, which is faster.
        """
        for at in range(0, len(words), JOINED_WORDS):
            group = words[at:at + JOINED_WORDS]
            ids = self._ids([f" {SEPARATOR} ".join(group)])[0]
            between = np.flatnonzero(ids == self.separator[0])
            if len(self.separator) == 1 and len(between) == len(group) - 1:
                yield np.delete(ids, between), np.diff(between, prepend=-1, append=len(ids)) - 1
            else:  # A word holds the separator itself.
                found = self._ids(group)
                yield np.concatenate(found), np.array([len(f) for f in found])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encoder(model: str) -> WordEncoder:
    """The worker process's encoder for this tokenizer, kept between tasks."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(model)
    return _ENCODERS[key]


def read_model(path: str) -> str:
    """Contents of a tokenizer file, to be sent to the tasks: executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(texts: pa.Array, model: str, end_id: int) -> Iterator[bytes]:
    """Ids of each text followed by ``end_id``, as little-endian unsigned 32-bit integers.

    A missing text counts as empty.
    """
    end, own = end_id.to_bytes(4, "little"), encoder(model)
    texts = pc.fill_null(texts, "")
    # Long texts are encoded in smaller batches, which bounds the memory.
    part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // BATCH_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, stop in zip(bounds[:-1], bounds[1:]):
        for ids in own.encode(texts.slice(start, stop - start)):
            yield ids.astype("<u4", copy=False).tobytes() + end
