"""Corpus jobs over stored tables: each takes a session and the folder holding them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslayers.llm import (classifier, contamination, exact, language, lines, mixing, packing, rules,
                           similarity, surrogates, token_files, tokens, whitening)
from obslayers.session import fresh_folder
from obslayers.sources.tables import read_table

SURROGATE_KEY = "obslayers"
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
MIN_QUALITY = 0.3


def tokenizer_path() -> str:
    """The tokenizer file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one stays of those with the same text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact.mark_exact_copies(docs).select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix with target weights by source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mix = mixing.plan_mix(docs)
    targets = mix.sources.select(F.col("source").alias("s"), "source_size", "target")
    rows = mixing.with_passes(docs, mix).select(
        "row.doc_id", "row.source", mixing.count_words(F.col("row.text")).alias("size"), "passes")
    return rows.join(targets, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"),
        "source")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return rules.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance2")


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by made-up values of the same kind."""
    docs = read_table(spark, tables_dir, "documents")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY).select("doc_id", "text", "n_entities")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents and their places in training sequences of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokens.read_model(tokenizer_path()), END_ID, with_ids=False)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, written to compact files and read back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(docs, path, tokens.read_model(tokenizer_path()), END_ID)
    return token_files.read_token_files(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of texts it is linked with by near duplicates."""
    return similarity.near_duplicates(read_table(spark, tables_dir, "documents"))


def trained_quality_model(spark: SparkSession, tables_dir: str) -> classifier.QualityModel:
    """Fit the quality model on labelled documents, leaving out every fifth by a hash of its id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    return classifier.fit_quality_model(docs.join(labels.where(~_held_out()), "doc_id"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = classifier.with_quality(docs, trained_quality_model(spark, tables_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    return lines.drop_boilerplate(read_table(spark, tables_dir, "pages"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page from its text, markup, address and host."""
    languages, likelihoods = language.fit_languages(read_table(spark, tables_dir, "documents"))
    return language.identify_languages(read_table(spark, tables_dir, "pages"), languages, likelihoods)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four directions in which they differ most, at equal variance.

    ``deviation`` is NULL where it exceeds 64 bits.
    """
    points = whitening.to_grid(read_table(spark, tables_dir, "embeddings"))
    model = whitening.fit_whitening(points)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return whitening.whiten(points, model).select("key", "deviation", F.posexplode("whitened")).select(
        F.col("key").alias("vec_id"), (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), F.col("col").alias("whitened"),
        F.get(explained, F.col("pos")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of test questions and answers."""
    found = contamination.find_passages(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))
    return found.select(
        F.col("key").alias("doc_id"), "n_words", F.size("spans").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256)
        .alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
