"""Mixing, quality rules and the quality classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from obslayers.llm.classifier import fit_quality_model, with_quality
from obslayers.llm.mixing import mix_sources, plan_mix, source_targets
from obslayers.llm.rules import FEATURES, judge_documents, least_determinants
from tests.llm.conftest import ODD_DOCS, WORDS, sentence


def test_targets_share_by_weight_up_to_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 400), ("c", 190), (None, 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # a stops at 30; b and c share the other 570 by 2 to 1.
    assert found == {"a": 30, "b": pytest.approx(380), "c": pytest.approx(190), None: 0}


def test_a_mix_takes_words_near_the_targets_and_repeats_itself(spark):
    rows = [(i, sentence(i, 20 + i % 30), "abc"[i % 3]) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r["source"]: r["target"] for r in plan_mix(df).sources.collect()}
    mixed = [tuple(r) for r in mix_sources(df, slot_rows=100).collect()]
    taken = Counter()
    for _, text, source in mixed:
        taken[source] += len(text.split())
    assert all(abs(taken[s] - targets[s]) < 150 for s in targets)
    assert max(Counter(mixed).values()) <= 3
    assert sorted(mixed) == sorted(tuple(r) for r in mix_sources(df.repartition(7), slot_rows=5000).collect())


def test_odd_rows_are_mixed(docs, no_docs):
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.where("trim(text) = ''").count() == 0
    assert mix_sources(no_docs).count() == 0


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        inside |= {i, i + 1, i + 2} if often[w] > 1 else set()
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_statistics_equal_plain_counts(spark, docs, no_docs):
    extra = [(20, "a b c a b c a\na b c a b c a\n\n | # é𝄞", "en", "a", 1), (21, "x x x x", "en", "a", 1)]
    both = docs.unionByName(spark.createDataFrame(extra, docs.schema))
    texts = {d: t for d, t, *_ in [*ODD_DOCS, *extra]}
    for r in judge_documents(both).collect():
        own = _counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == own
        assert r["base_failed"] == (own[0] < 50 or 100 * own[4] > 50 * own[0])
    assert judge_documents(no_docs).count() == 0


def _labelled(spark, n):
    rows = []
    for i in range(n):
        text = sentence(i, 60, 1 + i % 5)
        rows.append((i, "| ".join(text.upper().split()) if i % 4 == 0 else text, "en", "a", int(i % 4 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")


def test_outliers_are_rejected_and_usual_documents_kept(spark):
    rows = _labelled(spark, 800)
    usual = rows.where("quality = 1 OR doc_id % 40 = 0")
    judged = judge_documents(usual).where("NOT base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    assert dict(judged.collect()) == {0: 0.0, 1: 1.0}


def test_copies_of_one_junk_text_do_not_become_usual(spark):
    # Made-up texts: 600 of words drawn at random, and 300 copies of one in capitals with bars.
    draw = random.Random(1)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(60, 200))) for _ in range(600)]
    texts += ["| ".join(texts[0].upper().split())] * 300
    rows = [(i, text, "en", "a") for i, text in enumerate(texts)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(600))


def test_the_tightest_half_is_found(spark):
    # Made-up statistics: a usual cloud of correlated values, and two fifths far away in a wide one.
    draw = np.random.default_rng(3)
    usual = draw.normal(size=(600, 5)) @ np.tril(np.full((5, 5), 0.6)) + 2
    values = np.vstack([usual, draw.normal(size=(400, 5)) * 3 + 12])
    fair = spark.createDataFrame([("g", *map(float, v)) for v in values] + [("one", 1.0, 1.0, 1.0, 1.0, 1.0)],
                                 ["group", *FEATURES])
    found = {r["group"]: r for r in least_determinants(fair).collect()}
    floor = np.diag([f ** 2 for f in FEATURES.values()])

    def tightest():
        tries = []
        for _ in range(50):  # plain search from random rows
            core = values[draw.choice(1000, 6, replace=False)]
            for _ in range(30):
                gaps = values - core.mean(0)
                distance = (gaps @ np.linalg.inv(np.cov(core.T, bias=True) + floor) * gaps).sum(1)
                core = values[np.argsort(distance)[:500]]
            tries.append((np.linalg.det(np.cov(core.T, bias=True)), tuple(core.mean(0))))
        return min(tries)[1]

    assert np.allclose([found["g"][f"m_{i}"] for i in range(5)], tightest(), atol=0.15)
    assert found["g"]["n"] == 1000 and found["one"]["m_0"] == 1.0


def test_small_sources_are_judged_by_their_language(spark):
    # Made-up texts: 300 usual ones, and sources of one document each, usual or all capitals and bars.
    draw = random.Random(2)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(60, 200))) for _ in range(304)]
    rows = [(i, "| ".join(t.upper().split()) if i >= 302 else t, "en", "a" if i < 300 else f"s{i}", "x")
            for i, t in enumerate(texts)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string"))
    assert {r["doc_id"] for r in judged.where("NOT kept").collect()} == {302, 303}
    assert dict(judged.dtypes)["n_words"] == "bigint"


def test_the_classifier_tells_held_out_texts_apart(spark, docs, no_docs):
    rows = _labelled(spark, 400)
    model = fit_quality_model(rows.where("doc_id < 300"))
    scored = with_quality(rows.where("doc_id >= 300"), model).collect()
    assert all((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored)
    assert all(0 <= r["score"] <= 1 for r in with_quality(docs, model).collect())
    nothing = fit_quality_model(no_docs.withColumn("quality", F.lit(1)))
    assert {r["score"] for r in with_quality(docs, nothing).collect()} == {0.5}
    again = fit_quality_model(rows.where("doc_id < 300").repartition(7), sample_rows=100)
    once = fit_quality_model(rows.where("doc_id < 300").coalesce(1), sample_rows=100)
    assert (again.weights == once.weights).all() and again.slope == once.slope
    assert len(fit_quality_model(rows, sample_features=1).weights) == len(model.weights)
