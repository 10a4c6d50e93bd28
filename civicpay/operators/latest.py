"""Newest version of each key, as an aggregate rather than a window.

`max` over a struct compares field by field, so `max(struct(order..., row))` picks the newest
row of each key in a partial + final aggregate (sort-based, as the buffer is a struct): a key
with many versions is reduced in each map task before the shuffle. Nulls order first, so a null order field loses to
any value. Putting the full row last makes remaining ties resolve the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by `order`, then by the row's own values."""
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*payload).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(ordering).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload])
