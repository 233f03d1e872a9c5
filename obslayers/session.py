"""Session settings and the shared work folder.

Jobs that write tables (silver, gold, quarantine, stream checkpoints) put them
under the shared folder the cluster names in ``spark.checkpoint.dir``. That
folder must be visible to every executor, so a job never falls back to a
machine-local temporary folder on a cluster; only a ``local[...]`` session may
get one, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a deployment should start from: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics and splits skewed join partitions; the
# session clock is UTC so instants print the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries planned inside delete their shuffle files as soon as they end.

    Spark otherwise keeps the files until the driver collects its garbage. With much memory that
    is rare, and a job of many steps then fills the disks with what earlier steps shuffled.
    """
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def build_session(master: str = "local[*]", app_name: str = "obslayers",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings.

    A local session gets 8 shuffle partitions unless told otherwise. A cluster keeps its own
    number, which must suit its data.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if master.startswith("local"):
        shuffle_partitions = shuffle_partitions or 8
        # Do not merge shuffle partitions below 16 KB: a partitioned write of many small keys
        # then keeps several writer tasks.
        conf["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "16k"
        # One machine lists a partitioned table faster itself than through a job.
        conf["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "100000"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder as its
    checkpoint folder, which later calls find again. A cluster session without the
    setting is an error: executors could not see a local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="obslayers-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder.

    The folder is not created; writers create it. Each call returns a different
    path, so concurrent or repeated runs never write over each other.
    """
    root = checkpoint_root(spark)
    return join_path(root, "obslayers", f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs (``file:``, ``hdfs:``, ``s3a:``) alike."""
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])
    return os.path.join(base, *parts)
