"""Upserts append runs, reads take the newest versions, and full levels are merged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicpay.plans import postings
from civicpay.sources.keyed import KeyedTable


def folders(publisher, table):
    root = publisher.table_dir(table.runs_name).replace("file:", "")
    return {run: max(os.path.getmtime(os.path.join(root, run, f)) for f in os.listdir(os.path.join(root, run))) for run in os.listdir(root)}


def test_a_small_upsert_leaves_all_written_files_alone(spark, publisher, sf001):
    raw = spark.read.parquet(f"{sf001}/nyc_postings.parquet")
    postings.merge_into(publisher, raw)
    table = KeyedTable(publisher, postings.POSTINGS_TABLE, postings.POSTING_KEYS)
    before = folders(publisher, table)
    one = raw.orderBy("job_id").limit(1).withColumn("posting_updated", F.lit("2030-01-01T00:00:00.000"))
    after = postings.merge_into(publisher, one)
    now = folders(publisher, table)
    assert before.items() <= now.items() and len(now) == len(before) + 1
    added = (set(now) - set(before)).pop()
    assert publisher.read(table.runs_name).where(F.col("merge_run") == added).count() == 1
    key = one.first()
    got = after.where((F.col("job_id") == key.job_id) & (F.col("posting_type") == key.posting_type)).collect()
    assert [r.posting_updated for r in got] == ["2030-01-01T00:00:00.000"]
    assert after.columns == raw.columns
    assert after.count() == postings.newest_versions(raw).count()


@pytest.mark.parametrize("retained", [None, 1])
def test_full_levels_are_merged_and_show_the_same_rows(spark, publisher, retained):
    publisher.retained_versions = retained
    table = KeyedTable(publisher, "readings", ["k"], runs_per_level=2)
    newest = {}
    for i in range(9):
        batch = [(k, (i * 7 + (k or 0)) % 5, f"{i}-{k}") for k in (None, i % 3, 5 + i)]
        for k, at, value in batch:
            newest[k] = max(newest.get(k, (-1, "")), (at, value))
        shown = table.upsert(spark.createDataFrame(batch, "k int, at int, value string"), [F.col("at")])
        assert {r.k: (r["at"], r.value) for r in shown.collect()} == newest
        assert shown.count() == len(newest)
    # Nine upserts are a run of eight and one more.
    assert {level: len(runs) for level, runs in table.runs().items()} == {0: 1, 3: 1}
    in_use = {run for runs in table.runs().values() for run in runs}
    kept = set(folders(publisher, table))
    assert in_use < kept
    # 9 + 4 + 2 + 1 runs were written; with one merge retained, only the folders the last one replaced remain.
    assert len(kept) == (len(in_use) + 2 if retained else 16)


def test_an_upsert_taken_again_changes_nothing(spark, publisher):
    table = KeyedTable(publisher, "again", ["k"], runs_per_level=3)
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, None, "c")], "k int, at int, value string")
    for _ in range(4):
        shown = table.upsert(rows, [F.col("at")])
        assert sorted(tuple(r) for r in shown.select("k", "value").collect()) == [(1, "b"), (2, "c")]
