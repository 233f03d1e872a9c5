"""Ordered positions without moving a table into one task.

A 1-based position over a whole ordered table is usually written as
``row_number()`` over a window without ``partitionBy``, which sends every row to
a single task. Here the table is range-partitioned and sorted by the order
instead, pinned with a reliable checkpoint so its partitions cannot change, and
each row's position is its partition's offset plus its index inside the
partition. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from obslayers.session import checkpoint_root


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   start: int = 1) -> DataFrame:
    """``df`` plus an int column ``name`` numbering the rows in ``order`` from ``start``.

    ``order`` must be a total order (end it with a unique key) for the numbering to
    be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    pinned = df.orderBy(*order).checkpoint(eager=True)
    counts = pinned.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    by_pid = {row["pid"]: row["count"] for row in counts}
    n_parts = max(by_pid) + 1 if by_pid else 0
    offsets, running = [], start
    for pid in range(n_parts):
        offsets.append(running)
        running += by_pid.get(pid, 0)
    pid = F.spark_partition_id()
    index = F.monotonically_increasing_id() - (pid.cast("long") * F.lit(1 << 33))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(start)]), pid + 1)
    return pinned.withColumn(name, (offset + index).cast("int"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    ``limit`` after ``orderBy`` plans as a take-ordered operator that keeps at most
    ``k`` rows per task, so only ``k`` rows per task are ever exchanged.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k within the group.

    The rank filter lets Spark insert a partial group limit before the shuffle, so a
    group holding most rows is cut to ``k`` rows per task first.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)
