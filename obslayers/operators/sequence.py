"""The previous row of each row in a keyed series, without one task per key.

A ``lag`` over a window partitioned by the key alone puts every row of a key in
one task, so a key holding a third of the rows holds a third of the work. Here
the series is cut into (key, day) buckets: ``lag`` runs inside each bucket, and
the first row of a bucket takes the last row of the key's previous non-empty
bucket, found from one small row per bucket. Silver has at most one row per key
and minute, so no bucket exceeds 1,440 rows however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def previous_in_series(df: DataFrame, key: str, order: str, carry: list[str],
                       prefix: str = "prev_") -> DataFrame:
    """``df`` plus ``prev_<c>`` for each ``c`` in ``carry``: the value in the row of the
    same ``key`` that comes just before in ``order`` (NULL for the first row).

    One shuffle by (key, day) feeds both the in-bucket ``lag`` and each bucket's last
    row, so the input is computed once; only one small row per bucket is shuffled
    again by key to find the previous bucket.
    """
    bucket = "__bucket"
    b = df.withColumn(bucket, F.col(order).cast("date"))
    inner = Window.partitionBy(key, bucket).orderBy(order)
    whole = Window.partitionBy(key, bucket)
    last = F.max(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in carry])).over(whole)
    local = b.select("*", F.row_number().over(inner).alias("__rn"), last.alias("__last"),
                     *[F.lag(c).over(inner).alias(f"__lag_{c}") for c in carry])
    across = Window.partitionBy(key).orderBy(bucket)
    before = local.where(F.col("__rn") == 1).select(
        key, bucket, F.lag("__last").over(across).alias("__before"))
    out = local.join(before, [key, bucket], "left")
    for c in carry:
        out = out.withColumn(prefix + c, F.when(F.col("__rn") == 1, F.col(f"__before.{c}"))
                             .otherwise(F.col(f"__lag_{c}")))
    return out.drop(bucket, "__rn", "__last", "__before", *[f"__lag_{c}" for c in carry])
