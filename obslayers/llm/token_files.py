"""Token ids of a corpus in compact files.

Documents are sorted by id across the files. A file is Parquet and each of its rows holds the
ids of some consecutive documents, packed by :mod:`obslayers.llm.simple8b`: ``shard`` and
``before``, the number of ids in the shard's earlier blocks, give its place, ``keys`` and
``lengths`` its documents, ``words``, ``offsets`` and ``escaped`` the ids. Spark commits the
files, so a lost executor leaves no half-written one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslayers.llm import simple8b
from obslayers.llm.tokens import encoded

BLOCK_TOKENS = 1 << 18
_BLOCK = pa.schema([("shard", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("words", pa.binary()),
                    ("offsets", pa.binary()), ("escaped", pa.binary())])
_BLOCK_DDL = ("shard int, before long, keys array<long>, lengths array<long>, n_tokens long, "
              "words binary, offsets binary, escaped binary")


def write_token_files(df: DataFrame, path: str, model: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text, followed by ``end_id``, and write the ids to ``path`` in order of ``key``.

    A missing text counts as empty; a missing key comes first; equal keys come in order of
    a hash of their texts.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        keys: list = []
        ids: list[bytes] = []
        size = 0
        for batch in batches:
            texts = encoded(batch.column(1), model, end_id)
            for doc, own in zip(batch.column(0).to_pylist(), texts):
                keys.append(doc)
                ids.append(own)
                size += len(own) // 4
                if size >= BLOCK_TOKENS:
                    yield _block(shard, before, keys, ids)
                    keys, ids, size, before = [], [], 0, before + size
        if keys:
            yield _block(shard, before, keys, ids)

    ordered = df.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    # Sorting samples its keys to the driver: a hash keeps whole texts out of that sample.
    ordered.orderBy("key", F.xxhash64("text")).mapInArrow(blocks, _BLOCK_DDL).write.parquet(path)


def _block(shard: int, before: int, keys: list, ids: list[bytes]) -> pa.RecordBatch:
    numbers = np.frombuffer(b"".join(ids), "<u4")
    words, offsets, escaped = simple8b.encode(numbers)
    values = [shard, before, keys, [len(i) // 4 for i in ids], len(numbers), words.astype("<u8").tobytes(),
              offsets.astype("<u4").tobytes(), escaped.astype("<u8").tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _BLOCK)], schema=_BLOCK)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document ``key``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``, read from the files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    blocks = spark.read.schema(_BLOCK_DDL).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("tokens")).select(
        "shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("earlier"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = simple8b.decode(np.frombuffer(b["words"], "<u8"), np.frombuffer(b["offsets"], "<u4"),
                                      np.frombuffer(b["escaped"], "<u8"), b["n_tokens"]).astype("<u4").tobytes()
                lengths = np.array(b["lengths"], np.int64)
                ends = np.cumsum(lengths)
                own = [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), b["lengths"])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(b["keys"], pa.int64()), pa.array(b["start"] + ends - lengths),
                    pa.array(lengths), pa.array(map(zlib.crc32, own), pa.int64()),
                    pa.array(own if with_ids else [None] * len(own), pa.binary())],
                    ["key", "start", "n_tokens", "ids_crc32", "ids"])

    # One row for each task that wrote, so this side is small for any corpus.
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("earlier") + F.col("before"))
    out = placed.mapInArrow(documents, "key long, start long, n_tokens long, ids_crc32 long, ids binary")
    return out if with_ids else out.drop("ids")
