"""Joining per-group results back to rows when one group may hold a large share of the rows.

The per-group side (one row per key) is materialized first, so its size is known before the
join is planned:

- at most `max_broadcast_rows` keys: the side is broadcast and rows never move;
- beyond that: both sides are joined on (key, salt). Rows are dealt salts in [0, buckets) in turn,
  so equal rows are spread too, and each per-group row is repeated once per salt. A key holding a
  third of all rows is thus spread over `buckets` tasks instead of one.

Keys are compared null-safely: a null key is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpay.sources.staging import materialize

# Largest per-group side that is broadcast (rows); a few MiB for typical key widths.
MAX_BROADCAST_ROWS = 200_000
# Number of salt buckets used beyond the broadcast bound.
SALT_BUCKETS = 32


def dealt_salt(buckets: int) -> Column:
    """A salt for each row, dealt in turn within a partition."""
    return F.pmod(F.monotonically_increasing_id(), F.lit(buckets).cast("long"))


def join_group_rows(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Join `groups` (unique per key) onto `rows` by `keys`; returns rows' columns then groups'."""
    limit = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    salts = SALT_BUCKETS if buckets is None else buckets
    stored = materialize(groups)
    others = [c for c in stored.columns if c not in keys]
    g = stored.select(*[F.col(k).alias(f"_g_{k}") for k in keys], *others)
    cond = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    if stored.limit(limit + 1).count() <= limit:
        joined = rows.join(F.broadcast(g), cond, how)
    else:
        salted_rows = rows.withColumn("_salt", dealt_salt(salts))
        salted_groups = g.withColumn("_g_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
        joined = salted_rows.join(
            salted_groups, cond + [F.col("_salt") == F.col("_g_salt")], how
        ).drop("_salt", "_g_salt")
    return joined.drop(*[f"_g_{k}" for k in keys])
