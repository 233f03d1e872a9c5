"""Benchmark passages against a plain search through all windows."""

import random
import re

from obslayers.llm.contamination import find_passages

# Made-up items and texts, with nulls, short items, capitals, punctuation and other scripts.
ITEMS = [(1, "What is the tallest of the seven hills in old Rome, and why?"), (2, "Short item"), (3, None), (4, "!?"),
         (5, "É çà Größe 李雷 один два три четыре пять шесть семь восемь"), (2, "a second row of item two"),
         (None, "no id here"), (6, "one two one two one two one two one two one two one")]
TEXTS = [(1, "So: WHAT is -- the tallest of the seven hills in old Rome and why not"), (2, "a short ITEM, twice: short item!"),
         (3, None), (4, ""), (5, "x größe é çà Größe 李雷 один два три четыре пять шесть семь"), (6, "no id here; no id here"),
         (7, "one two " * 3000), (8, "clean text"), (8, "clean text"), (9, "tallest of the seven hills in old Rome and"),
         (None, "short item"), (10, "\x00short\x00item\x7f")]


def _words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [(m.group(), m.span()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)]


def _expected(texts, items, window=10):
    windows = {}
    for item, text in items:
        words = tuple(w for w, _ in _words(text))
        for i in range(max(1, len(words) - window + 1)) if words else ():
            windows.setdefault(words[i:i + window], set()).add("" if item is None else str(item))
    rows = []
    for key, text in texts:
        words, hit, found = _words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                own = windows.get(tuple(w for w, _ in words[i:i + length]))
                if own:
                    hit |= set(range(i, i + length))
                    found |= own
        rows.append((key, len(words), [words[i][1] for i in sorted(hit)], sorted(found)))
    return sorted(rows, key=repr)


def _found(spark, texts, items, **options):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return sorted([(r["key"], r["n_words"], [tuple(s) for s in r["spans"]], r["items"])
                   for r in find_passages(docs, benchmark, **options).collect()], key=repr)


def test_passages_of_odd_rows(spark):
    assert _found(spark, TEXTS, ITEMS) == _expected(TEXTS, ITEMS)
    assert _found(spark, [], ITEMS) == []
    assert [r[2:] for r in _found(spark, TEXTS, [])] == [([], [])] * len(TEXTS)


def test_a_benchmark_for_several_automata(spark, monkeypatch):
    monkeypatch.setattr("obslayers.llm.contamination.PIECE_WORDS", 4)
    assert _found(spark, TEXTS, ITEMS, automaton_words=20) == _expected(TEXTS, ITEMS)


def test_passages_of_random_texts(spark):
    rng = random.Random(3)
    def text(longest):
        return " ".join(rng.choice("abc") for _ in range(rng.randrange(longest)))
    items, texts = [(i, text(8)) for i in range(20)], [(i, text(60)) for i in range(60)]
    assert _found(spark, texts, items, window=4) == _expected(texts, items, 4)
