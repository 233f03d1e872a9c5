"""Packing, token files and their coding: exact round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from obslayers.llm import simple8b
from obslayers.llm.packing import first_fit_decreasing, pack_documents
from obslayers.llm.token_files import read_token_files, write_token_files
from obslayers.llm.tokens import encoded, read_model
from obslayers.session import fresh_folder
from tests.llm.conftest import ODD_DOCS


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _ids(model, text):
    return [*Tokenizer.from_str(model).encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
@pytest.mark.parametrize("top", [1, 2, 50_000, 2**61, 2**64 - 1])
def test_numbers_come_back(n, top):
    rng = np.random.default_rng(n)
    numbers = rng.integers(0, top, n, dtype=np.uint64, endpoint=True) >> rng.integers(0, 9, n, dtype=np.uint64)
    assert (simple8b.decode(*simple8b.encode(numbers), n) == numbers).all()


def test_token_files_hold_every_document_in_order(spark, docs, no_docs, model):
    path = fresh_folder(spark, "ids")
    write_token_files(docs, path, model, 2)
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [r["key"] for r in rows] == sorted(d for d, *_ in ODD_DOCS)
    texts, start = {d: t for d, t, *_ in ODD_DOCS}, 0
    for r in rows:
        ids = _ids(model, texts[r["key"]])
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)
    empty = fresh_folder(spark, "ids")
    write_token_files(no_docs, empty, model, 2)
    assert read_token_files(spark, empty).count() == 0


def test_first_fit_decreasing_equals_the_plain_rule():
    lengths = np.random.default_rng(1).integers(1, 101, 300)
    bins, offsets = first_fit_decreasing(lengths, 100)
    used = []
    for i in np.argsort(-lengths, kind="stable"):
        home = next((b for b, u in enumerate(used) if u + lengths[i] <= 100), len(used))
        used += [0] * (home == len(used))
        assert (bins[i], offsets[i]) == (home, used[home])
        used[home] += lengths[i]


def test_sequences_hold_every_id_once(docs, no_docs, model):
    rows = pack_documents(docs, model, 2, size=512).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], {})[r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc_id, text, *_ in ODD_DOCS:
        assert [i for _, p in sorted(pieces[doc_id].items()) for i in p] == _ids(model, text)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert pack_documents(no_docs, model, 2).count() == 0


def test_copies_of_one_row_spread_over_the_groups(spark, model):
    rows = spark.range(0, 4000, numPartitions=2).selectExpr("1L doc_id", "'one and the same text' text")
    packed = pack_documents(rows, model, 2, group_bytes=100_000)
    groups = packed.selectExpr("sequence_id >> 32 g").groupBy("g").count().collect()
    assert sum(r["count"] for r in groups) == 4000
    assert len(groups) > 5 and max(r["count"] for r in groups) < 1000


def test_words_with_the_separator_and_odd_letters(model):
    texts = ["a \x1f b", "\x1f", None, "", "\u0301y x", "\u0130ST \u03a3\u039f\u03a3 \ufb01", "it's <|endoftext|> x<|endoftext|>y", "|| \x1f\x1f x"]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoded(pa.array(texts), model, 2)] == [_ids(model, t) for t in texts]
