"""Projections, filters, tagging, unions and sorted domains.

All operators are lazy and use built-in expressions only, so Catalyst merges adjacent filters
and projections into one scan-filter-project stage and pushes equality filters into the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Project, rename and reorder: `{new_name: source column name or expression}`."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(dst) for dst, src in mapping.items()])


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows where every column equals its value exactly (null never matches)."""
    if not conditions:
        return df
    pred = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in conditions.items()])
    return df.filter(pred)


def drop_sentinel(df: DataFrame, column: str, token: str) -> DataFrame:
    """Drop rows whose column is null or holds a marker text such as 'null'."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != F.lit(token)))


def filter_in(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Keep rows whose column is one of the values."""
    return df.filter(F.col(column).isin(list(values)))


def any_contains(column: Column | str, needles: Iterable[str]) -> Column:
    """True when the text contains any of the needles (case-sensitive substring)."""
    c = F.col(column) if isinstance(column, str) else column
    preds = [c.contains(n) for n in needles]
    if not preds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, preds)


def filter_contains(df: DataFrame, column: str, needles: Iterable[str]) -> DataFrame:
    """Keep rows whose column contains any of the needles."""
    return df.filter(any_contains(column, needles))


def filter_range(df: DataFrame, column: str, lo: object, hi: object) -> DataFrame:
    """Keep rows whose column lies in the inclusive range [lo, hi]."""
    return df.filter(F.col(column).between(F.lit(lo), F.lit(hi)))


def tag_source(df: DataFrame, column: str, label: str) -> DataFrame:
    """Add a constant column naming where the rows came from."""
    return df.withColumn(column, F.lit(label))


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Domain of the columns, null included as a value."""
    return df.select(*columns).distinct()


def sorted_domain(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct values in ascending order (by code point for text)."""
    return distinct_values(df, *columns).orderBy(*columns)
