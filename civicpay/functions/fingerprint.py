"""A digest of whole rows, to find exact repeats without shuffling the rows themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame) -> Column:
    """128-bit digest of all columns of `df`, equal just for equal rows.

    Every value is preceded by its length, so values can't run into each other, and null differs from
    empty text. Times count by their microseconds, whatever the session's time zone.
    """
    parts = []
    for field in df.schema.fields:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        text = (F.unix_micros(column) if field.dataType.typeName() == "timestamp" else column).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.md5(F.concat(*parts)))
