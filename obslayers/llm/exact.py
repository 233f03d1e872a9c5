"""Exact duplicates by merging sorted runs of digests in a tree.

Every text becomes a digest (SHA-256, checked by its length and a second hash, so a
collision of one hash cannot join two texts). The digests form a fixed number of runs.
In each round, groups of runs merge: rows of equal digest collapse to the largest
document id and their count. The last round leaves one row per distinct text. A text
that a third of all rows share is thus reduced by many tasks in the first round, and
only a handful of rows per text ever meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslayers.llm.columns import body

RUNS = 16
FAN_IN = 4
_DIGEST = ["x_sha", "x_len", "x_hash"]


def _digests(text: Column) -> list[Column]:
    whole = body(text)
    return [F.sha2(whole.cast("binary"), 256).alias("x_sha"),
            F.octet_length(whole).alias("x_len"), F.xxhash64(whole).alias("x_hash")]


def merge_digest_runs(df: DataFrame, key: str = "doc_id", text: str = "text",
                      runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text: its digest, ``keep`` (id and repeats of it) and ``group_size``.

    Of equal texts the largest id is kept; a NULL id is smaller than any other.
    """
    run = F.pmod(F.xxhash64("x_id"), F.lit(runs)).cast("int")
    level = (df.select(*_digests(F.col(text)), F.col(key).alias("x_id"))
             .groupBy(*_DIGEST, "x_id").agg(F.count("*").alias("group_size"))
             .select(*_DIGEST, run.alias("run"), "group_size",
                     F.struct(F.col("x_id").alias("id"), F.col("group_size").alias("twins"))
                     .alias("keep")))
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                 .groupBy(*_DIGEST, "run")
                 .agg(F.max("keep").alias("keep"), F.sum("group_size").alias("group_size")))
    return level.drop("run")


def mark_exact_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row as ``row`` with its verdict: ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    A missing text counts as empty. Rows that repeat an id together with its text are one
    document: they share the verdict and all count in ``group_size``.
    """
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     F.col(key).alias("x_row_id"), *_digests(F.col(text)))
    winners = merge_digest_runs(df, key, text)
    return rows.join(winners, _DIGEST).select(
        "row", F.col("keep.id").alias("keep_id"), "group_size",
        F.col("x_row_id").eqNullSafe(F.col("keep.id")).alias("kept"),
        F.col("x_sha").alias("text_sha256"), F.col("keep.twins").alias("twins"))


def drop_exact_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row of each distinct text: that of the largest id.

    If several rows repeat both that id and the text, any one of them stays.
    """
    kept = mark_exact_copies(df, key, text).where("kept")
    single = kept.where("twins = 1").select("row.*")
    repeated = kept.where("twins > 1").dropDuplicates(["text_sha256"]).select("row.*")
    return single.unionByName(repeated)
