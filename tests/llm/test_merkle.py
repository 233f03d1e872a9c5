"""Merkle trees and proofs against a plain tree in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from obslayers.llm.merkle import audit_copy, build_manifest, folded_root, leaf_digest, siblings
from tests.llm.conftest import ODD_DOCS


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes, fanout):
    """The root, and the siblings of every leaf from the lowest level up."""
    proofs, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for start in runs:
            for i in range(start, min(start + fanout, len(nodes))):
                rest = "".join(nodes[j] for j in range(start, min(start + fanout, len(nodes))) if j != i)
                for leaf in members[i]:
                    proofs[leaf] += rest
        members = [sum(members[s:s + fanout], []) for s in runs]
        nodes = [_hash("".join(nodes[s:s + fanout])) for s in runs]
    return nodes[0], proofs


def _expected(rows, fanout):
    """For each (group, key, leaf): subroot, root, siblings."""
    groups = {}
    for group, key, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in names]
    root, upper = _tree([t[0] for t in trees], fanout)
    return sorted(((g, k if known else None, leaf, t[0], root, p + u) for g, t, u in zip(names, trees, upper)
                   for (known, k, leaf), p in zip(sorted(groups[g]), t[1])), key=repr)


def _found(df, **options):
    proofs = build_manifest(df, **options).select(
        "row.lang", "row.doc_id", "row.leaf", "subroot", "root", siblings(F.col("proof")),
        folded_root(F.col("row.leaf"), F.col("proof")))
    rows = proofs.collect()
    assert all(r[6] == r["root"] for r in rows)
    return sorted((tuple(r[:6]) for r in rows), key=repr)


def test_leaf_digest(docs):
    columns = [F.col(c) for c in ("doc_id", "source", "text")]
    found = [r[0] for r in docs.select(leaf_digest(*columns)).collect()]
    assert found == [_leaf(d, source, text) for d, text, _, source, _ in ODD_DOCS]


@pytest.mark.parametrize(("fanout", "block_levels"), [(2, 12), (2, 1), (3, 1)])
def test_proofs(spark, docs, fanout, block_levels):
    # Groups of many sizes, so that last runs are short at every level.
    rows = [("é" if n % 2 else f"g{n}", i, _hash(f"{n}-{i}")) for n in (1, 2, 3, 6, 8, 10, 29) for i in range(n)]
    rows += [(None, None, _hash("a")), (None, None, _hash("a")), (None, 5, _hash("b")), ("", 1, _hash("c"))]
    df = spark.createDataFrame(rows, "lang string, doc_id long, leaf string")
    assert _found(df, fanout=fanout, block_levels=block_levels) == _expected(rows, fanout)


def test_no_rows_and_changed_rows(spark):
    assert build_manifest(spark.createDataFrame([], "lang string, doc_id long, leaf string")).count() == 0
    df = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), leaf_digest(F.col("id")).alias("leaf"))
    forged = folded_root(leaf_digest(F.lit("forged")), F.col("proof"))
    assert build_manifest(df).where(forged == F.col("root")).count() == 0


def test_audit_of_a_changed_copy(docs):
    both = docs.withColumn("size_now", F.when(F.col("doc_id") == 7, 8).otherwise(F.col("size")))
    rows = audit_copy(both, ["doc_id", "size", "text"], {"size": "size_now"}).collect()
    assert sorted((r["doc_id"], r["verified"]) for r in rows) == [(d, d != 7) for d, *_ in ODD_DOCS]
