"""Spelling suggestions: the closest place name for searches that found nothing.

Texts within two edits of each other become equal when up to two characters are deleted from
each. So both sides are expanded into what is left after such deletions, joined on equality, and
only the pairs that meet are compared. It is enough to delete from the first characters: the
beginnings of two such texts become equal in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslayers.operators.places import lower_each, search_text

MAX_EDITS = 2
# Characters that deletions are made from: more of them mean more rows but fewer false pairs.
BEGINNING = 14


def deletions(text: Column, most: int) -> Column:
    """All texts that are left after deleting up to ``most`` characters."""
    def one_fewer(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(
            F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    levels = [F.array(text)]
    for _ in range(most):
        levels.append(F.array_distinct(F.flatten(F.transform(levels[-1], one_fewer))))
    return F.array_distinct(F.concat(*levels))


def _by_deletions(texts: DataFrame, name: str, most: int) -> DataFrame:
    return texts.select(name, F.explode(deletions(F.substring(name, 1, BEGINNING), most)).alias("left"))


def similar_pairs(texts: DataFrame, names: DataFrame, most: int = MAX_EDITS) -> DataFrame:
    """Pairs of a ``text`` and a ``name`` at most ``most`` edits apart, with their ``edits``.

    An edit inserts, deletes or replaces one character (a Unicode code point).
    """
    met = _by_deletions(texts, "text", most).join(_by_deletions(names, "name", most), "left")
    pairs = met.where(F.abs(F.length("text") - F.length("name")) <= most).select("text", "name").distinct()
    return pairs.withColumn("edits", F.levenshtein("text", "name", most)).where("edits >= 0")


def spelling_suggestions(unmatched: DataFrame, gazetteer: DataFrame, most: int = MAX_EDITS) -> DataFrame:
    """The closest place name for every search that found nothing, if one is close enough.

    Fewest edits first, then the greatest population (NULL last), then the least place id.
    ``unmatched`` has ``query_id`` and ``query``; a text searched many times is compared once.
    """
    searches = unmatched.select("query_id", lower_each(search_text(F.col("query"))).alias("text"))
    rank = [F.col("population").isNull().alias("unknown"), (-F.col("population")).alias("size"), "place_id"]
    # Places that share a name always tie on edits, so only the best of them can be suggested.
    places = gazetteer.groupBy(lower_each(F.col("name")).alias("name")).agg(
        F.min(F.struct(*rank, F.col("name").alias("suggestion"))).alias("place"))
    pairs = similar_pairs(searches.select("text").distinct(), places.select("name"), most)
    best = pairs.join(places, "name").groupBy("text").agg(F.min(F.struct("edits", "place")).alias("best"))
    return searches.join(best, "text").select(
        "query_id", "best.place.place_id", "best.place.suggestion", "best.edits")
