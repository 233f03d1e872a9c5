"""Mixing sources to target weights by weighted fair queueing.

Within its source every document has a random but repeatable place. Its virtual finish
time is the number of words its source has sent up to and including it, divided by the
source's target. Sending documents in order of finish time serves all sources in
proportion to their targets, and cutting the order at the total budget leaves each source
near its target. A source whose target exceeds its size starts over, up to a fixed number
of passes.

No running total is taken over a whole source or over the whole corpus in one task: totals
of hash or time slots come first, and exact positions are computed within a slot.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslayers.llm.columns import body, count_words, settle

WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
SLOT_ROWS = 20_000


@dataclass
class Mix:
    """``sources``: source, source_size, target. ``draws``: x_draw and the passes taken of it."""

    sources: DataFrame
    draws: DataFrame


def _draw(key: str, text: str, source: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, body(F.col(text)), source), 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES, share: float = 1.0) -> DataFrame:
    """Targets that share ``share`` of all words by weight, none above its cap.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in code point
    order, NULL last, take the weights in turn. A source's target stops at ``max_passes``
    times its size; what is left over is shared among the others by weight, again and again.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = settle(sizes.withColumn("weight", F.element_at(
        cycle, (position % len(weights) + 1).cast("int"))).withColumn(
        "cap", F.col("source_size") * float(max_passes)))
    # The common level: targets are min(cap, level * weight). Sources fill up in order of
    # cap / weight; the first one that the level so far does not fill up settles it.
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    ratio = F.col("cap") / F.col("weight")
    order = Window.orderBy(ratio, "source")
    below = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (ranked.select(ratio.alias("ratio"),
                           ((F.lit(float(total) * share) - below) / open_weight).alias("level"))
             .where("ratio >= level").agg(F.min_by("level", "ratio")).first()[0])
    target = F.col("cap") if level is None else F.least("cap", F.lit(level) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def plan_mix(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
             share: float = 1.0, seed: int = 17, slot_rows: int = SLOT_ROWS) -> Mix:
    """Decide how often the mix takes each document. Reads the texts once."""
    light = settle(df.select(F.col(source).alias("source"),
                             _draw(key, text, source, seed).alias("x_draw"),
                             count_words(F.col(text)).alias("size"))
                   .groupBy("source", "x_draw").agg(F.sum("size").alias("size")))
    targets = settle(source_targets(light.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, max_passes, share))
    bits = max(0, math.ceil(math.log2(max(1, light.count()) / slot_rows)))
    slotted = light.where("size > 0").withColumn("slot", F.shiftright("x_draw", 63 - bits))
    by_slot = Window.partitionBy("source").orderBy("slot")
    before = (slotted.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
              .select(F.col("source").alias("s"), F.col("slot").alias("k"),
                      (F.sum("slot_size").over(by_slot) - F.col("slot_size")).alias("before")))
    inside = F.sum("size").over(Window.partitionBy("source", "slot").orderBy("x_draw"))
    t = targets.select(F.col("source").alias("t"), "source_size", "target")
    sent = (slotted.withColumn("inside", inside)
            .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("slot") == F.col("k")))
            .join(t, F.col("source").eqNullSafe(F.col("t")))
            .select("x_draw", "size", "source_size", "target",
                    (F.col("before") + F.col("inside")).alias("sent")))
    passes = F.sequence(F.lit(0), F.lit(max_passes - 1))
    queue = settle(sent.select("x_draw", "size", F.explode(F.transform(
        passes, lambda p: (F.col("sent") + p * F.col("source_size")) / F.col("target")))
        .alias("finish")))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    last = _cut(queue, budget, bits)
    taken = queue.where(F.struct("finish", "x_draw") <= F.struct(F.lit(last[0]), F.lit(last[1])))
    return Mix(targets, taken.groupBy("x_draw").agg(F.count("*").cast("int").alias("passes")))


def _cut(queue: DataFrame, budget: float, bits: int) -> tuple[float, int]:
    """Finish time and draw of the last document that the budget still covers."""
    slots = 1 << (bits + 2)
    timed = queue.withColumn("slot", F.floor(F.least("finish", F.lit(4.0)) * slots))
    sums = timed.groupBy("slot").agg(F.sum("size").alias("slot_size"))
    running = sums.withColumn("upto", F.sum("slot_size").over(Window.orderBy("slot")))
    crossing = running.where(F.col("upto") > budget).orderBy("slot").first()
    if crossing is None:
        return math.inf, (1 << 63) - 1
    room = budget - (crossing["upto"] - crossing["slot_size"])
    order = Window.orderBy("finish", "x_draw")
    inside = (timed.where(F.col("slot") == crossing["slot"])
              .withColumn("upto", F.sum("size").over(order)).where(F.col("upto") <= room)
              .agg(F.max(F.struct("finish", "x_draw"))).first()[0])
    return tuple(inside) if inside else (crossing["slot"] / slots, -1)


def with_passes(df: DataFrame, mix: Mix, key: str = "doc_id", text: str = "text",
                source: str = "source", seed: int = 17) -> DataFrame:
    """Every row as ``row`` with ``passes``, how often the mix takes it (0: not at all).

    Rows equal in id, text and source are taken together. Documents without a word are
    never taken: they add nothing to the mix.
    """
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     _draw(key, text, source, seed).alias("x_draw"))
    return rows.join(mix.draws, "x_draw", "left").select(
        "row", F.coalesce("passes", F.lit(0)).alias("passes"))


def mix_sources(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                **options) -> DataFrame:
    """The mix itself: ``df``'s rows, each as often as the mix takes it."""
    taken = with_passes(df, plan_mix(df, key, text, source, **options), key, text, source,
                        options.get("seed", 17)).where("passes > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "passes"))).select("row.*")
