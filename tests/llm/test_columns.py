"""Helpers shared by the corpus operators."""

import time

from obslayers.llm.columns import settle


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffled():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before = shuffled()
    stored = settle(spark.range(1000).repartition(4, "id").groupBy("id").count())
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert stored.count() == 1000
