"""Finding which of many patterns occur in which texts, without comparing every text with every pattern.

Texts are indexed by their short substrings. A pattern is looked up by the one of its own short
substrings that the fewest texts have, and only the texts found that way are searched for the
whole pattern. Both steps are equi-joins, so neither side has to fit into memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_LENGTH = 3


def _keys(text: str) -> Column:
    """All distinct substrings of up to KEY_LENGTH characters, the empty one included."""
    lengths = ", ".join(f"substring({text}, i, {n})" for n in range(1, KEY_LENGTH + 1))
    return F.expr(f"array_distinct(concat(array(''), flatten(transform(sequence(1, greatest(length({text}), 1)), i -> array({lengths})))))")


def containing_texts(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Distinct pairs (`text`, `pattern`) of two one-column tables where the pattern occurs in the text.

    Upper and lower case differ. The empty pattern occurs in every text; nulls match nothing.
    """
    named = texts.toDF("text").where("text IS NOT NULL").distinct()
    index = named.select("text", F.explode(_keys("text")).alias("key"))
    frequency = index.groupBy("key").agg(F.count(F.lit(1)).alias("texts"))
    wanted = patterns.toDF("pattern").where("pattern IS NOT NULL").distinct()
    # A key shorter than both KEY_LENGTH and the pattern says less than a longer one that holds it.
    longest = F.filter(_keys("pattern"), lambda key: F.length(key) == F.least(F.length("pattern"), F.lit(KEY_LENGTH)))
    lookups = wanted.select("pattern", F.explode(longest).alias("key")).join(frequency, "key", "left")
    # A key that no text has counts as 0 and rules its pattern out.
    rarest = lookups.groupBy("pattern").agg(F.min_by("key", F.struct(F.coalesce("texts", F.lit(0)), "key")).alias("key"))
    return rarest.join(index, "key").where(F.col("text").contains(F.col("pattern"))).select("text", "pattern")
