"""Distributed positions and top-k against Python sorting of made-up rows."""

import random

from pyspark.sql import functions as F

from obslayers.operators.ordering import top_k, top_k_per_group, with_positions


def _data(spark, n=5000, seed=4):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", "c", None]), rnd.choice([None, *range(50)])) for i in range(n)]
    return rows, spark.createDataFrame(rows, "id bigint, grp string, v int").repartition(13)


def test_positions_are_consecutive_and_ordered(spark):
    rows, df = _data(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = [(r["position"], r["id"]) for r in with_positions(df, order).collect()]
    expected = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_positions_start_and_empty(spark):
    _, df = _data(spark, 10)
    got = sorted(r["position"] for r in with_positions(df, [F.col("id")], start=2).collect())
    assert got == list(range(2, 12))
    assert with_positions(df.where("id < 0"), [F.col("id")]).count() == 0


def test_top_k_and_per_group(spark):
    rows, df = _data(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    head = [(r["position"], r["id"]) for r in top_k(df, order, 7).orderBy("position").collect()]
    expected = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))[:7]
    assert head == [(i + 1, r[0]) for i, r in enumerate(expected)]
    per = top_k_per_group(df, ["grp"], order, 3).collect()
    for g in ["a", "b", "c", None]:
        want = sorted([r for r in rows if r[1] == g],
                      key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))[:3]
        have = sorted([(r["position"], r["id"]) for r in per if r["grp"] == g])
        assert have == [(i + 1, r[0]) for i, r in enumerate(want)]
