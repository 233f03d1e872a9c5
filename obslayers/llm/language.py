"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

The text gives a likelihood per language (letter triples). The language that the page declares
in its markup and the last part of its address each give another, from how often they go with
each language in the corpus. The prior is that of the host: its pages counted by language,
smoothed towards those of all hosts with the same ending, and these towards the whole corpus. All
counts come from grouped aggregation, and a page's own count is taken out of its prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslayers.llm.columns import body, settle
from obslayers.llm.lines import host_of, visible_lines

SAMPLE_ROWS = 4000
TRIPLES = 1 << 15
MOST_EVIDENCE = 40.0
SMOOTHING = 5.0
_GAPS = re.compile(r"[\W\d_]+")


def letter_triples(text: str) -> np.ndarray:
    """Hashed triples of letters in lower case, words set apart by one space."""
    points = np.frombuffer(f" {_GAPS.sub(' ', text.lower())} ".encode("utf-32-le", "surrogatepass"), "<u4")
    if len(points) < 3:
        return np.zeros(0, np.int64)
    mixed = points[:-2] * np.uint32(7919) + points[1:-1] * np.uint32(104729) + points[2:] * np.uint32(1299709)
    return ((mixed ^ (mixed >> np.uint32(15))) % TRIPLES).astype(np.int64)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """All languages and the log-likelihood of every triple in each.

    Each language is learnt from about ``sample_rows`` different texts, or all if it has fewer.
    """
    def count(texts: pd.DataFrame) -> pd.DataFrame:
        seen = np.zeros(TRIPLES, np.int64)
        for t in texts["text"]:
            seen += np.bincount(letter_triples(t), minlength=TRIPLES)
        return pd.DataFrame({"lang": [texts["lang"].iloc[0]], "seen": [seen.astype("<i8").tobytes()]})

    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    hashed = known.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    # Copies have one hash, so they are counted and taken once.
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()
    shares = known.sparkSession.createDataFrame(
        [(r["lang"], 1.0 if r["texts"] <= sample_rows else sample_rows / r["texts"]) for r in sizes],
        "lang string, share double")
    sample = (hashed.join(F.broadcast(shares), "lang")
              .where(F.pmod("hash", F.lit(1 << 40)) < F.col("share") * (1 << 40))
              .dropDuplicates(["lang", "hash"]).select("lang", "text"))
    rows = sample.groupBy("lang").applyInPandas(count, "lang string, seen binary").toPandas().sort_values("lang")
    if rows.empty:
        return ["und"], np.zeros((TRIPLES, 1))
    seen = np.array([np.frombuffer(s, "<i8") for s in rows["seen"]], float) + 0.5
    return rows["lang"].tolist(), np.log(seen / seen.sum(axis=1, keepdims=True)).T


def _normal(logs: Column) -> Column:
    """Probabilities from an array of log-likelihoods."""
    shifted = F.transform(F.array(logs), lambda a: F.transform(a, lambda x: F.exp(x - F.array_max(a))))[0]
    return F.transform(F.array(shifted), lambda a: F.transform(
        a, lambda x: x / F.aggregate(a, F.lit(0.0), lambda s, y: s + y)))[0]


def _sums(rows: DataFrame, by: list[str], n: int, name: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.array(*[F.sum(F.col("share")[i]) for i in range(n)]).alias(name))


def identify_languages(pages: DataFrame, languages: list[str], likelihoods: np.ndarray, key: str = "page_id",
                       url: str = "url", html: str = "html", smoothing: float = SMOOTHING) -> DataFrame:
    """``key``, ``host``, ``declared``, ``text_lang``, ``lang`` and its ``probability`` for every page.

    A page without text is judged by its other evidence; without any, by the whole corpus.
    """
    n, table = len(languages), likelihoods.astype(np.float32)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                triples = letter_triples(text)
                total = table[triples].sum(axis=0, dtype=float) if len(triples) else np.zeros(n)
                # Neighbouring triples repeat each other: a long text is strong evidence, not certainty.
                spread = total.max() - total.min()
                out.append(((total - total.max()) * min(1.0, MOST_EVIDENCE / max(spread, 1e-9))).tolist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(out, pa.list_(pa.float64()))], [*batch.schema.names[:-1], "logs"])

    host = host_of(F.col(url))
    tag = F.regexp_extract(body(F.col(html)), r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)
    inputs = pages.select(F.col(key).alias("key"), host.alias("host"), F.lower(tag).alias("declared"),
                          F.regexp_extract(host, r"([^.]*)$", 1).alias("ending"),
                          F.array_join(visible_lines(F.col(html)), "\n").alias("text"))
    kind = inputs.schema["key"].dataType.simpleString()
    rows = settle(inputs.mapInArrow(
        evidence, f"key {kind}, host string, declared string, ending string, logs array<double>")
        .withColumn("share", _normal(F.col("logs"))))
    everywhere = rows.agg(*[F.sum(F.col("share")[i]) for i in range(n)]).first()
    corpus = np.array([x or 0.0 for x in everywhere]) + 1.0
    corpus = F.array(*[F.lit(float(x)) for x in corpus / corpus.sum()])

    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0.0), lambda s, x: s + x)

    def smooth(counts: Column, own: Column, towards: Column) -> Column:
        """Shares from counts without the page's own, drawn towards a wider group's shares."""
        rest = F.greatest(total(counts) - total(own), F.lit(0.0))
        return F.transform(counts, lambda c, i: (
            F.greatest(c - own[i], F.lit(0.0)) + smoothing * towards[i]) / (rest + smoothing))

    def given(counts: Column, own: Column) -> Column:
        """How likely the page's mark is in each language, compared with elsewhere."""
        shares = smooth(counts, own, corpus)
        return F.transform(shares, lambda s, i: F.log(s / corpus[i]))

    joined = (rows.join(_sums(rows, ["host"], n, "by_host"), "host")
              .join(_sums(rows, ["ending"], n, "by_ending"), "ending")
              .join(_sums(rows, ["declared"], n, "by_declared"), "declared")
              .withColumn("wider", smooth(F.col("by_ending"), F.col("share"), corpus))
              .withColumn("prior", smooth(F.col("by_host"), F.col("share"), F.col("wider")))
              .withColumn("mark", F.when(F.col("declared") != "", given(F.col("by_declared"), F.col("share")))
                          .otherwise(F.array_repeat(F.lit(0.0), n))))
    fused = joined.withColumn("fused", _normal(F.transform(
        "logs", lambda x, i: x + F.col("mark")[i] + F.log(F.col("prior")[i]))))
    names = F.array(*[F.lit(x) for x in languages])

    def best(a: str) -> Column:
        return names[F.array_position(a, F.array_max(a)).cast("int") - 1]

    return fused.select(F.col("key").alias(key), "host", F.nullif("declared", F.lit("")).alias("declared"),
                        best("share").alias("text_lang"), best("fused").alias("lang"),
                        F.array_max("fused").alias("probability"))
