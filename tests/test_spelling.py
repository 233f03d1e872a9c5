"""Spelling suggestions against a comparison of all pairs in plain Python."""

import random

from obslayers.operators import spelling

# Made-up names: shared ones, accents, combined marks, long ones that differ early or late.
NAMES = [(1, "Oslo", 5), (2, "Oslo", 9), (3, "oslo", None), (4, "Ósló", 1), (5, "Bo", None), (6, "", 3), (7, "Ølusa", 2),
         (8, "A very long name of a place by the river", 4), (9, "Ósló", 7), (10, "\U0001f3d4abc", 1)]
QUERIES = ["oslq", " OSLOO ", "os", "slo", "olso", "b", "very long name of a place by the river",
           "a very long name of a place by the rivXY", "a very long name of a place by the rXYZr", "xyzabc", "🏔🏔abc", "øLUSSA",
           "nothing like it", "slx" * 300]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(queries, names, most):
    found = {}
    for number, query in enumerate(queries):
        text = query.strip().lower()
        close = [(_edits(text, name.lower()), size is None, -(size or 0), place, name) for place, name, size in names
                 if abs(len(text) - len(name)) <= most]
        best = min((c for c in close if c[0] <= most), default=None)
        if best:
            found[number] = (best[3], best[4], best[0])
    return found


def _found(spark, queries, names, most):
    searches = spark.createDataFrame(list(enumerate(queries)), "query_id long, query string")
    gazetteer = spark.createDataFrame(names, "place_id long, name string, population long")
    rows = spelling.spelling_suggestions(searches, gazetteer, most).collect()
    return {r["query_id"]: (r["place_id"], r["suggestion"], r["edits"]) for r in rows}


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    for most in (1, 2):
        assert _found(spark, QUERIES, NAMES, most) == _expected(QUERIES, NAMES, most)


def test_suggestions_for_random_texts(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 22))) for _ in range(500)]
    names = [(i, text, i % 7) for i, text in enumerate(texts[:250])]
    assert _found(spark, texts[250:], names, 2) == _expected(texts[250:], names, 2)


def test_only_texts_that_meet_are_compared(spark):
    texts = spark.createDataFrame([("oslo",)], "text string")
    names = spark.createDataFrame([("osla",)], "name string")
    plan = spelling.similar_pairs(texts, names)._jdf.queryExecution().executedPlan().toString()
    assert "Join [left#" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
