"""Joining group statistics back to rows: broadcast within the bound, salted beyond it."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicpay.operators.joins import dealt_salt, join_group_rows
from tests.oracle_support import same_rows


def test_salted_join_equals_broadcast_join(spark):
    # A made-up skewed table: one key holds most rows, null keys form their own group.
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 < 9, F.lit("warm")).alias("k"),
        (F.col("id") % 7).alias("v"),
    )
    groups = rows.groupBy("k").agg(F.avg("v").alias("mean"))
    small = join_group_rows(rows, groups, ["k"], max_broadcast_rows=10)
    salted = join_group_rows(rows, groups, ["k"], max_broadcast_rows=1, buckets=8)
    assert small.count() == 3000
    ok, detail = same_rows(salted.toPandas(), small.toPandas())
    assert ok, detail
    salted_plan = salted._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in salted_plan


def test_equal_rows_are_spread_over_all_salts(spark):
    same = spark.range(0, 3200, 1, 4).selectExpr("'a' as k", "1 as v")
    counts = [r["count"] for r in same.groupBy(dealt_salt(32).alias("salt")).count().collect()]
    assert counts == [100] * 32
