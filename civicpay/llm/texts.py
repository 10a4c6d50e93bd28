"""Distinct texts of a table, so that exact copies are worked on once.

Rows are matched to their text's result by the MD5 digest of the text, which needs no unique
document id and works for any other columns the table has. Added columns carry the prefix
`_text_`, so a table's own columns never clash with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "_text_key"


def text_key(text: Column) -> Column:
    """Binary digest that identifies a text; null for a null text."""
    return F.unhex(F.md5(text))


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def distinct_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per distinct non-null text: its key, the text and its number of rows.

    Copies are combined before the shuffle. Plans that use the result several times read one
    shuffle, because the sub-plans are equal.
    """
    return (
        docs.select(text_key(quoted(text)).alias(KEY), quoted(text).alias("text"))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    )


def attach(docs: DataFrame, results: DataFrame, text: str = "text") -> DataFrame:
    """Give every row of `docs` the results of its text; `results` has a KEY column.

    The rows keep all their columns but the text, which `results` may supply anew, and columns
    named as a result, which the result replaces. Rows with a null text stay, with null results.
    """
    replaced = {text.lower(), *(c.lower() for c in results.columns)}
    rest = [quoted(c) for c in docs.columns if c.lower() not in replaced]
    return docs.select(*rest, text_key(quoted(text)).alias(KEY)).join(results, KEY, "left").drop(KEY)
