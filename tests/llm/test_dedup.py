"""Exact and near duplicates against plain Python."""

import hashlib
import random
import re
from itertools import combinations
from obslayers.llm.exact import drop_exact_copies, mark_exact_copies
from tests.llm.conftest import ODD_DOCS


def test_exact_copies(docs, no_docs):
    groups = {}
    for doc_id, text, *_ in ODD_DOCS:
        groups.setdefault(text or "", []).append(doc_id)
    rows = mark_exact_copies(docs).select("row.doc_id", "row.text", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(rows) == len(ODD_DOCS)
    for doc_id, text, keep, size, kept, digest in rows:
        own = groups[text or ""]
        assert (keep, size, kept) == (max(own), len(own), doc_id == max(own))
        assert digest == hashlib.sha256((text or "").encode()).hexdigest()
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(max(g) for g in groups.values())
    assert drop_exact_copies(no_docs).count() == 0


def _shingles(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = {}
    for doc_id, text in rows:
        sets[doc_id] = _shingles(text)
    label = {d: d for d in sets}
    links = [(a, b) for a, b in combinations(sorted(sets), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {d: (len(sets[d]), label[d]) for d in sets}
