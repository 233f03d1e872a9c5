"""A Merkle tree over a dataset, with a proof for every row, by butterfly exchange.

Rows are leaves of one tree per group (a language, say), in order of their keys, and the groups'
roots are the leaves of a last tree. ``fanout`` neighbours at a time are hashed into their parent.

The leaves of a group are dealt out in aligned blocks, and each block hashes its own subtree. Then
blocks swap their roots: in every round, each block gets the roots of the ``fanout - 1`` subtrees
beside its own and hashes their parent itself. Many blocks compute the same parent, but after the
last round each one knows all siblings up to the root, so no second pass has to carry them down.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslayers.llm.columns import settle

FANOUT = 2
# Levels of the tree inside a block: a block has fanout ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of some values, each with its length in front, so that no two rows look the same."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the lowest level up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def build_manifest(df: DataFrame, leaf: str = "leaf", key: str = "doc_id", group: str = "lang",
                   fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row as ``row`` with its group's ``subroot``, the ``root`` and its ``proof``.

    The column ``leaf`` holds the rows' digests. A proof lists, for each level from the leaf up,
    the digests ``before`` and ``after`` the node in its run. Rows of a group come in order of their
    keys, a missing key first, and rows that share a key in order of their digests. Groups come in
    order of their names, a missing one first.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    name = F.concat(F.lit("="), F.col(group).cast("string"))
    leaves = df.select(F.coalesce(name, F.lit("")).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"),
                       row.alias("row"))
    rows, blocks = _grow(leaves, fanout, block_levels)
    roots = blocks.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("digest").alias("leaf"), F.lit(0).alias("row"))
    top_rows, top_blocks = _grow(roots, fanout, block_levels)
    top = _proofs(top_rows, top_blocks, fanout, block_levels).select(
        F.col("key").alias("tree"), F.col("digest").alias("root"), F.col("path").alias("upper"))
    placed = blocks.join(top, "tree").select(
        "tree", "block", "digest", "root", F.concat("path", "upper").alias("path"))
    return _proofs(rows, placed, fanout, block_levels).select(
        "row", F.col("digest").alias("subroot"), "root", F.col("path").alias("proof"))


def audit_copy(df: DataFrame, columns: list[str], copied: dict[str, str], key: str = "doc_id",
               group: str = "lang") -> DataFrame:
    """Build the manifest of a table and check a later copy of its rows against it.

    ``columns`` are hashed into the leaves; ``copied`` names, for some of them, the column that has the
    copy's value. Every row comes back with its ``leaf``, ``subroot``, ``root`` and ``proof_sha256``, the
    hash of its siblings, the ``folded_root`` of the copy, and whether that is ``verified``.
    """
    now = [copied.get(c, c) for c in columns]
    digests = [leaf_digest(*[F.col(f"`{c}`") for c in names]).alias(name)
               for name, names in (("leaf", columns), ("copy", now))]
    proofs = build_manifest(df.select(F.col(key).alias("key"), F.col(group).alias("group"), *digests),
                            key="key", group="group")
    hashed = F.sha2(siblings(F.col("proof")).cast("binary"), 256)
    return proofs.select(
        F.col("row.key").alias(key), "row.leaf", "subroot", "root", hashed.alias("proof_sha256"),
        folded_root(F.col("row.copy"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _grow(leaves: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """The leaves with their places, and per block the root of its tree and the path there."""
    rows = settle(_placed(leaves, fanout ** levels))

    def top(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        digest = _subtree(table.sort_by("at")["leaf"].to_pylist(), block, fanout, levels)[-1]
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "digest": digest})

    tops = rows.select("tree", "block", "at", "leaf").groupBy("tree", "block").applyInArrow(
        top, "tree string, block long, digest string")
    return rows, _exchange(tops, fanout)


def _placed(leaves: DataFrame, size: int) -> DataFrame:
    """The leaves with the ``block`` of ``size`` that each belongs to, and its place ``at`` there.

    Once the leaves are sorted, a task only has to know how many leaves of its first tree lie in
    earlier tasks. The random number lets Spark split a run of equal rows.
    """
    pinned = settle(leaves.orderBy("tree", "key", "leaf", F.rand(1)))
    trees = pinned.groupBy(F.spark_partition_id().alias("task"), "tree").count()
    tasks = trees.groupBy("task").agg(F.min("tree").alias("first"), F.max("tree").alias("last"),
                                      F.max_by("count", "tree").alias("in_last"))
    earlier, previous, length = {}, None, 0
    for task, first, last, in_last in sorted(tasks.collect()):
        earlier[task] = length if first == previous else 0
        length = in_last + (earlier[task] if first == last else 0)
        previous = last

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, place = None, 0
        for batch in batches:
            places, start = np.arange(batch.num_rows), 0
            runs = pc.run_end_encode(batch["tree"])
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if name != tree:
                    place = earlier[TaskContext.get().partitionId()] if tree is None else 0
                places[start:end] += place - start
                tree, place, start = name, place + end - start, end
            yield batch.append_column("block", pa.array(places // size)).append_column("at", pa.array(places % size))

    schema = T.StructType([*pinned.schema.fields, T.StructField("block", T.LongType()), T.StructField("at", T.LongType())])
    return pinned.mapInArrow(place, schema)


def _subtree(nodes: list[str], block: int, fanout: int, levels: int) -> list[list[str]]:
    """All levels of a block's tree, from its leaves to its root.

    The first block ends at a single node. Later ones, of which the last may be short, go up as
    many levels as a full block.
    """
    found = [nodes]
    while len(nodes) > 1 or block and len(found) <= levels:
        nodes = [sha256("".join(nodes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]
        found.append(nodes)
    return found


def _exchange(tops: DataFrame, fanout: int) -> DataFrame:
    """Per ``tree`` and ``block`` the tree's root as ``digest`` and the ``path`` from the block to it.

    In each round the subtrees are ``fanout`` times as large. A block asks one block of each
    subtree beside its own, and the blocks of a group spread their questions over all of them.
    """
    blocks = tops.groupBy("tree").agg((F.max("block") + 1).alias("blocks"))
    state = settle(tops.join(blocks, "tree").withColumn("path", F.array().cast(_PATH)))
    most, span = state.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        first = F.floor(F.col("block") / (span * fanout)) * span * fanout + F.col("place") * span
        asked = first + (F.col("block") % span) % F.least(F.lit(span), F.col("blocks") - first)
        questions = (state.where(F.col("blocks") > span)
                     .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))))
                     .where(first < F.col("blocks")).withColumn("asked", asked))
        answers = state.select("tree", F.col("block").alias("asked"), F.struct("digest").alias("other"))
        groups = questions.join(answers, ["tree", "asked"]).groupBy("tree", "block").agg(
            F.first("blocks").alias("blocks"), F.first("path").alias("path"),
            F.array_sort(F.collect_list(F.struct("place", "other.digest"))).alias("run"))
        own = F.floor(F.col("block") / span) % fanout
        before, after = _joined(lambda place: place < own), _joined(lambda place: place > own)
        hashed = groups.select(
            "tree", "block", F.sha2(_joined(lambda place: place >= 0).cast("binary"), 256).alias("digest"), "blocks",
            F.concat("path", F.array(F.struct(before.alias("before"), after.alias("after")))).alias("path"))
        state = settle(state.where(F.col("blocks") <= span).unionByName(hashed))
        span *= fanout
    return state.drop("blocks")


def _joined(wanted) -> Column:
    """Digests of a run's nodes at the wanted places, in one text."""
    return F.array_join(F.transform(F.filter("run", lambda node: wanted(node["place"])), lambda node: node["digest"]), "")


def _proofs(rows: DataFrame, blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``key`` and ``row`` of every leaf with the columns of its block, whose ``path`` starts at the leaf."""
    kept = [f for f in blocks.schema.fields if f.name not in ("tree", "block", "path")]

    def prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("at")
        tree = _subtree(leaves["leaf"].to_pylist(), block["block"][0].as_py(), fanout, levels)[:-1]
        upper, paths = block["path"][0].as_py(), []
        for at in range(len(leaves)):
            path = []
            for nodes in tree:
                start = at - at % fanout
                path.append({"before": "".join(nodes[start:at]), "after": "".join(nodes[at + 1:start + fanout])})
                at //= fanout
            paths.append(path + upper)
        found = {f.name: pa.repeat(block[f.name][0], len(leaves)) for f in kept}
        return pa.table({"key": leaves["key"], "row": leaves["row"], **found, "path": pa.array(paths, pa.list_(_STEP))})

    path = T.StructField("path", blocks.schema["path"].dataType)
    groups = [df.groupBy("tree", "block") for df in (rows, blocks)]
    return groups[0].cogroup(groups[1]).applyInArrow(
        prove, T.StructType([rows.schema["key"], rows.schema["row"], *kept, path]))
