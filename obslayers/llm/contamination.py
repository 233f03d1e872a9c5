"""Benchmark passages in a corpus, found by an Aho-Corasick automaton.

Test questions and answers are cut into windows of ten consecutive words; a shorter item is one
window. One automaton holds all windows and reads each document once. Its symbols are words, so a
window costs ten nodes, and a word that no item has breaks every window. Words are compared
without case and punctuation, and every match is mapped back to its place in the original text.

A benchmark too large for one automaton is dealt out to several, by a hash, and the documents are
read once for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslayers.llm.columns import settle

WINDOW = 10
# An automaton of this many words takes about 150 MB.
AUTOMATON_WORDS = 200_000
# Longer items are cut into overlapping pieces, which can go to different automata.
PIECE_WORDS = 10_000

_BLANK = ord(" ")
# Of ASCII, only letters and digits belong to words; other characters' bytes all do.
_NORMAL = bytes(b if b > 127 or chr(b).isalnum() else _BLANK for b in bytes(range(256)).lower())
_SPANS = "array<struct<start: int, end: int>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text in lower case (A-Z only); none for a missing text."""
    return (text or b"").translate(_NORMAL).split()


class PassageFinder:
    """Finds the windows of some items, given as pairs of an item's id and its words."""

    def __init__(self, passages: tuple[tuple[str, bytes], ...], window: int):
        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, joined in passages:
            text = "".join(self._symbol(word) for word in joined.split())
            for start in range(max(1, len(text) - window + 1)):
                owners.setdefault(text[start:start + window], set()).add(item)
        self.owners = list(owners.values())
        self.automaton = ahocorasick.Automaton()
        for number, text in enumerate(owners):
            self.automaton.add_word(text, (number, len(text)))
        self.automaton.make_automaton()

    def _symbol(self, word: bytes) -> str:
        # Character 0 stands for words that no item has; surrogates are not characters.
        code = len(self.symbols) + 1
        return self.symbols.setdefault(word, chr(code if code < 0xD800 else code + 0x800))

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, the span of each word inside a passage, and the items found."""
        words = words_of(text)
        if not words or not self.owners:
            return len(words), [], []
        hit, found = np.zeros(len(words), bool), set()
        for end, (number, length) in self.automaton.iter("".join(map(self.symbols.get, words, repeat("\0")))):
            hit[end - length + 1:end + 1] = True
            found.add(number)
        spans = word_spans(text)[hit].tolist() if found else []
        return len(words), spans, sorted(set().union(*(self.owners[n] for n in found)))


def word_spans(text: bytes) -> np.ndarray:
    """Start and end of every word, counted in characters of the original text."""
    in_word = np.frombuffer(text.translate(_NORMAL), np.uint8) != _BLANK
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    first_bytes = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(first_bytes)])[edges].reshape(-1, 2)


@lru_cache(maxsize=1)
def _finder(passages: tuple[tuple[str, bytes], ...], window: int) -> PassageFinder:
    """The worker process's automaton, kept between tasks."""
    return PassageFinder(passages, window)


def _passages(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Normalised words of every item, in pieces that share ``window - 1`` words."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, whole in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(whole)
                last = max(1, len(words) - window + 1) if words else 0
                for start in range(0, last, PIECE_WORDS):
                    own = words[start:start + PIECE_WORDS + window - 1]
                    rows.append((name, start, len(own), b" ".join(own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in
                 enumerate((pa.string(), pa.int64(), pa.int64(), pa.binary()))], ["item", "start", "n", "words"])

    name = F.coalesce(F.col(item).cast("string"), F.lit(""))
    return benchmark.select(name.alias("item"), F.col(text).cast("string").cast("binary").alias("text")).mapInArrow(
        pieces, "item string, start long, n long, words binary")


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = WINDOW,
                  automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Per document ``key``, ``n_words``, ``spans`` and ``items``.

    ``spans`` holds the place of every word inside a benchmark passage, in characters of the original
    text; ``items`` the ids, as text, of the items that such passages come from, each once. Missing
    texts have no words, and items without words match nothing. Items that share an id are one
    item; a missing item id counts as empty text. Repeated documents are all returned.
    """
    passages = settle(_passages(benchmark, item, item_text, window))
    total = passages.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = -(-total // automaton_words) or 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").cast("binary").alias("text"))
    dealt = passages.withColumn("part", F.pmod(F.xxhash64("item", "start"), F.lit(parts)))
    if parts == 1:
        return _scan(rows, dealt, window)
    marked = rows.withColumn("key", F.struct("key", F.sha2("text", 256).alias("digest")))
    scans = reduce(DataFrame.unionAll, (_scan(marked, dealt.where(F.col("part") == p), window) for p in range(parts)))
    merged = scans.groupBy("key").agg(
        F.first("n_words").alias("n_words"), _union("spans"), _union("items"), F.count("*").alias("scans"))
    copies = F.array_repeat(F.lit(0), (F.col("scans") / parts).cast("int"))
    return merged.withColumn("copy", F.explode(copies)).select("key.key", "n_words", "spans", "items")


def _union(name: str):
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)


def _scan(rows: DataFrame, dealt: DataFrame, window: int) -> DataFrame:
    """Read every document once with an automaton of the given passages, a bounded number."""
    passages = tuple((r["item"], bytes(r["words"])) for r in dealt.select("item", "words").collect())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(passages, window)
        for batch in batches:
            counts, spans, items = [], [], []
            for value in batch.column(1):
                n, where, found = finder.find(value.as_py())
                counts.append(n)
                spans.append([{"start": a, "end": b} for a, b in where])
                items.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, _SPANS_TYPE),
                 pa.array(items, pa.list_(pa.string()))], ["key", "n_words", "spans", "items"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scan, f"key {kind}, n_words long, spans {_SPANS}, items array<string>")
