"""Column helpers shared by the corpus operators.

A word is a longest run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslayers.session import checkpoint_root, freed_shuffles

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def body(text: Column) -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def count_words(text: Column) -> Column:
    """Number of words; 0 for a missing text."""
    return F.regexp_count(body(text), F.lit(WORD)).cast("long")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once however often ``use`` refers to it.

    Spark evaluates an expression again for every element when a lambda refers to it;
    a lambda's own argument is computed once.
    """
    return F.transform(F.array(value), use)[0]


def settle(df: DataFrame) -> DataFrame:
    """``df`` stored once in the shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    with freed_shuffles(df.sparkSession):
        # A new plan, whose shuffles nothing else reads.
        return df.select("*").checkpoint(eager=True)
