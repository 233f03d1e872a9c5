"""Packing documents into training sequences of one length with little padding.

Documents become token ids, cut where they exceed a sequence. The pieces are dealt at
random into groups of bounded size, and each group is packed by first-fit decreasing: the
longest piece first, each into the first sequence with room. A tournament tree over the free
room of the sequences finds that one in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslayers.llm.tokens import encoded

SEQUENCE_TOKENS = 4096
GROUP_BYTES = 16_000_000
_ROW_BYTES = 256


class Rooms:
    """Free room of a row of bins, all full-sized at first, as a tree of maxima."""

    def __init__(self, bins: int, size: int):
        self.leaves = 1 << max(0, (bins - 1).bit_length())
        self.tree = [size] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take ``length`` from the first bin with room for it and return the bin."""
        tree, node = self.tree, 1
        while node < self.leaves:
            node *= 2
            if tree[node] < length:
                node += 1
        tree[node] -= length
        found = node - self.leaves
        while node > 1:
            node //= 2
            best = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == best:
                break
            tree[node] = best
        return found


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of every item and its offset there. No item may be longer than ``size``."""
    order = np.argsort(-lengths, kind="stable")
    rooms, used = Rooms(len(lengths), size), np.zeros(len(lengths), np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        found = rooms.place(length)
        bins[item], offsets[item] = found, used[found]
        used[found] += length
    return bins, offsets


def token_pieces(df: DataFrame, model: str, end_id: int, key: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``size`` tokens: id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``ids``.

    ``repeat`` tells equal rows apart: 0 for the first in a task, else a number of its own.
    Every document ends with ``end_id``, so an empty or missing text is one piece of one token.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        task = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1), model, end_id)):
                row = hash((doc, ids))
                repeat = seen[row] and task + seen[row]
                seen[row] += 1
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at:at + 4 * size]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                 piece if with_ids else None, repeat))
                if len(rows) >= 2000:
                    yield _batch(rows, schema)
                    rows = []
            if rows:
                yield _batch(rows, schema)

    kind = df.select(key).schema[0].dataType
    schema = pa.schema([("key", _arrow(kind)), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
                        ("repeat", pa.int64())])
    ddl = (f"key {kind.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, "
           "ids binary, repeat long")
    return df.select(F.col(key), F.col(text).cast("string")).mapInArrow(cut, ddl)


def _arrow(kind) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.simpleString()]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def pack_documents(df: DataFrame, model: str, end_id: int, key: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS, group_bytes: int = GROUP_BYTES,
                   with_ids: bool = True) -> DataFrame:
    """Pieces of :func:`token_pieces` with ``sequence_id`` and ``offset``, their place in a sequence.

    The pieces of a sequence follow one another without gaps. ``model`` is the tokenizer's
    definition, which must drop white space. The number of groups follows the size of the
    texts, so a task packs about ``group_bytes`` of text at a time in any corpus. Repeated rows
    are dealt out like others.
    """
    total = df.agg(F.sum(F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)) + _ROW_BYTES)).first()[0]
    groups = max(1, round((total or 0) / group_bytes))
    pieces = token_pieces(df, model, end_id, key, text, size, with_ids).withColumn(
        "group", F.pmod(F.xxhash64(F.lit(5), "key", "start", "ids_crc32", "repeat"), F.lit(groups))).drop("repeat")

    if not with_ids:
        pieces = pieces.drop("ids")

    def pack(group: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(group.column("length").to_numpy(), size)
        number = group.column("group").to_numpy() * (1 << 32) + bins
        return group.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offsets))

    fields = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    packed = pieces.groupBy("group").applyInArrow(pack, fields)
    return packed.drop("group").withColumnRenamed("key", key)
