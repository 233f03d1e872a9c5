"""The nearest tracked city of every place, exactly, without comparing all pairs.

Cities are put into a tree of boxes around the unit sphere in space, so that the poles and the
180° meridian are nowhere special. Places that lie close together, for the number of cities around,
form a group. All groups go down the tree together, one level per round. Every box names one of its
cities, and a group keeps the boxes that may hold the nearest city of one of its places, which are
those that begin no farther away than the closest of the named cities. Each place then chooses among
the boxes of its group in the same way, and only the cities in those that are no farther away
either are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from obslayers.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from obslayers.session import checkpoint_root

# Boxes with at most this many different points are not divided further.
LEAF_POINTS = 32
# Each level divides a box by four along every axis; the last boxes are some metres wide.
LEVELS = 10
AXES = ("x", "y", "z")
# Far above the rounding error of the distances, and below a centimetre on the ground.
SLACK = 1e-9


def on_earth(lat: Column, lon: Column) -> Column:
    """Whether both coordinates are known and in range."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def _with_vector(points: DataFrame) -> DataFrame:
    vector = unit_vector(F.col("lat"), F.col("lon"))
    return points.select("*", *[value.alias(axis) for axis, value in zip(AXES, vector)])


def _cell(level: Column) -> Column:
    """Number of the box of a level that a point lies in."""
    parts = F.pow(F.lit(4), level)
    steps = [F.least(F.floor((F.col(a) + 1) / 2 * parts), parts - 1).cast("long") for a in AXES]
    return reduce(lambda cell, step: cell * (1 << 2 * LEVELS) + step, steps)


def _boxes(placed: DataFrame) -> DataFrame:
    """The tree: per box its parent, the extent of its points, one of them and whether it is divided."""
    extent = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    # All three are of the same point, the first that comes.
    one = [F.first(a).alias(f"one_{a}") for a in AXES]
    return placed.groupBy("level", "cell", "parent").agg(F.count("*").alias("points"), *extent, *one).withColumn(
        "last", (F.col("points") <= LEAF_POINTS) | (F.col("level") == LEVELS))


def _distances(low: dict[str, Column], high: dict[str, Column]) -> tuple[Column, Column]:
    """Straight distances from places in an extent: the least to a box, the greatest to its named city."""
    near = far = F.lit(0.0)
    for a in AXES:
        gap = F.greatest(F.lit(0.0), F.col(f"low_{a}") - high[a], low[a] - F.col(f"high_{a}"))
        span = F.greatest(F.col(f"one_{a}") - low[a], high[a] - F.col(f"one_{a}"))
        near, far = near + gap * gap, far + span * span
    return F.sqrt(near), F.sqrt(far)


def _grouped(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """``points`` with their group: the boxes they lie in, one level below the last divided one."""
    divided = boxes.where("NOT last").select("level", "cell")
    deepest = divided.agg(F.max("level")).first()[0] or 0
    inside = F.lit(0)
    for level in range(1, deepest + 1):
        own = divided.where(F.col("level") == level).select(F.col("cell").alias("own"), F.lit(level).alias("found"))
        points = points.join(own, _cell(F.lit(level)) == F.col("own"), "left").withColumn(
            "inside", F.greatest(inside, F.coalesce("found", F.lit(0)))).drop("own", "found")
        inside = F.col("inside")
    level = F.least(inside + 1, F.lit(LEVELS))
    return points.withColumns({"group_level": level, "group_cell": _cell(level)}).drop("inside")


def _descend(groups: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per group the last boxes that may hold the nearest city of one of its places."""
    own = ["group_level", "group_cell", *[f"{side}_{a}_own" for side in ("low", "high") for a in AXES]]
    extent = [f"{side}_{a}" for side in ("low", "high", "one") for a in AXES]
    near, far = _distances(*[{a: F.col(f"{side}_{a}_own") for a in AXES} for side in ("low", "high")])
    closest = F.min("far").over(Window.partitionBy("group_level", "group_cell"))

    def enter(parents: DataFrame, children: DataFrame) -> DataFrame:
        inside = parents.select(*own, (F.col("level") + 1).alias("level"), F.col("cell").alias("parent"))
        return inside.join(children, ["level", "parent"]).select(
            *own, "level", "cell", "last", *extent, near.alias("near"), far.alias("far"))

    def keep_close(reached: DataFrame) -> DataFrame:
        kept = reached.withColumn("closest", closest).where(F.col("near") <= F.col("closest") + SLACK)
        return kept.drop("closest").checkpoint(eager=True)

    start = groups.select("*", F.lit(0).alias("level"), F.lit(0).cast("long").alias("cell"))
    # The first level has at most 64 boxes.
    state = keep_close(enter(start, F.broadcast(boxes.where("level = 1"))))
    while not state.where("NOT last").isEmpty():
        state = keep_close(state.where("last").unionByName(enter(state.where("NOT last"), boxes)))
    return state.groupBy("group_level", "group_cell").agg(
        F.collect_list(F.struct("level", "cell", *extent)).alias("boxes"))


def _choose(points: DataFrame, found: DataFrame) -> DataFrame:
    """Per point those boxes of its group that may hold its nearest city, and how far that is at most."""
    here = {a: F.col(a) for a in AXES}
    to_named = F.transform("boxes", lambda box: sum((box[f"one_{a}"] - here[a]) * (box[f"one_{a}"] - here[a]) for a in AXES))
    closest = F.sqrt(F.array_min(to_named)) + SLACK
    near, _ = _distances(here, here)
    return points.join(found, ["group_level", "group_cell"]).withColumn("closest", closest).select(
        "lat", "lon", *AXES, "closest", F.inline("boxes")).where(near <= F.col("closest")).select(
        "lat", "lon", "level", "cell",
        (2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.col("closest") / 2))).alias("most_km"))


def _candidates(close: DataFrame, placed: DataFrame) -> DataFrame:
    """Per point the cities that may be its nearest.

    Most cities of a box are too far. They go here, before all candidates are sorted by point.
    """
    members = placed.select("level", "cell", F.col("lat").alias("city_lat"), F.col("lon").alias("city_lon"), "reading")
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("city_lat"), F.col("city_lon"))
    return close.join(members, ["level", "cell"]).where(distance <= F.col("most_km")).select(
        "lat", "lon", distance.alias("distance_km"), "reading")


def nearest_conditions(places: DataFrame, latest: DataFrame) -> DataFrame:
    """The latest reading of the tracked city nearest to every place, however far it is.

    Of equally near cities the first in code-point order is taken. A place without usable
    coordinates keeps its row with NULLs.
    """
    checkpoint_root(places.sparkSession)
    found = ["city", "weather_timestamp", "temperature_celsius"]
    cities = latest.select(*found, F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
    # Cities at one point tie at any distance; places at one point share their answer.
    spots = _with_vector(cities.where(on_earth(F.col("lat"), F.col("lon"))).groupBy("lat", "lon").agg(
        F.min(F.struct(*found)).alias("reading")))
    placed = spots.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS)))).withColumns(
        {"cell": _cell(F.col("level")), "parent": _cell(F.col("level") - 1)}).checkpoint(eager=True)
    boxes = _boxes(placed).checkpoint(eager=True)
    located = places.select("place_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    points = located.select("lat", "lon").where(on_earth(F.col("lat"), F.col("lon"))).distinct()
    grouped = _grouped(_with_vector(points), boxes).checkpoint(eager=True)
    groups = grouped.groupBy("group_level", "group_cell").agg(
        *[f(a).alias(f"{side}_{a}_own") for side, f in (("low", F.min), ("high", F.max)) for a in AXES])
    close = _choose(grouped, _descend(groups, boxes))
    best = _candidates(close, placed).groupBy("lat", "lon").agg(F.min(F.struct("distance_km", "reading")).alias("best"))
    return located.join(best, ["lat", "lon"], "left").select(
        "place_id", "best.reading.city", "best.distance_km", "best.reading.weather_timestamp",
        "best.reading.temperature_celsius")
