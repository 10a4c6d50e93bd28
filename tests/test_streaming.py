"""Streams over hand-made landing files: restart in the middle, late corrections, late old versions."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import uuid

import pytest

from civicpay.plans import cleaning, postings
from civicpay.streaming import payroll, postings as streaming_postings
from tests.fixture_tables import NYC_ROWS, nyc_frame, posting_versions
from tests.oracle_support import same_rows


def land(df, landing_dir: str, index: int) -> None:
    """Write one extract file into the landing folder."""
    tmp = f"{landing_dir}_tmp/{uuid.uuid4().hex}"
    df.coalesce(1).write.parquet(tmp)
    os.makedirs(landing_dir, exist_ok=True)
    (part,) = glob.glob(f"{tmp}/*.parquet")
    shutil.move(part, f"{landing_dir}/extract-{index:05d}.parquet")


@pytest.fixture()
def folders(scratch):
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    return f"{root}/landing", f"{root}/checkpoint"


def payroll_extracts(spark):
    # Three invented extracts: fiscal 2018, fiscal 2019, and a correction file for 2014 landing last.
    first = nyc_frame(spark, [r for r in NYC_ROWS if r[0] == "2018"], "citywide_payroll_fy2018.csv", dt.datetime(2018, 9, 1))
    second = nyc_frame(spark, [r for r in NYC_ROWS if r[0] == "2019"], "citywide_payroll_fy2019.csv", dt.datetime(2019, 9, 1))
    late = nyc_frame(
        spark,
        [("2014", "POLICE DEPARTMENT", "POLICE OFFICER", "ACTIVE", "per Annum", "41000.00"),
         ("2014", "POLICE DEPARTMENT", "POLICE OFFICER", "ACTIVE", "per Annum", "41000.00"),
         (" 2014", "FIRE DEPARTMENT", "FIREFIGHTER", "ACTIVE", "per Annum", "$1,000")],
        "payroll_corrections_2020.csv",
        dt.datetime(2020, 2, 1),
    )
    return [first, second, late]


def test_history_stream_survives_restart_and_takes_late_rows(spark, publisher, folders):
    landing, checkpoint = folders
    extracts = payroll_extracts(spark)
    schema = extracts[0].schema
    land(extracts[0], landing, 0)
    payroll.stream_history(publisher, payroll.read_landings(spark, landing, schema, 1), checkpoint)
    land(extracts[1], landing, 1)
    land(extracts[2], landing, 2)
    # A second run of the same files must not add them twice.
    payroll.stream_history(publisher, payroll.read_landings(spark, landing, schema, 1), checkpoint)
    got = payroll.stream_history(publisher, payroll.read_landings(spark, landing, schema, 1), checkpoint)
    everything = extracts[0].unionByName(extracts[1]).unionByName(extracts[2])
    ok, detail = same_rows(got.toPandas(), cleaning.clean_nyc_history_rows(everything).toPandas())
    assert ok, detail


def test_history_stream_lists_the_published_files_once_a_run(spark, publisher, folders, monkeypatch):
    landing, checkpoint = folders
    extracts = payroll_extracts(spark)
    for i in range(6):
        land(extracts[i % 3], landing, i)
    payroll.stream_history(publisher, payroll.read_landings(spark, landing, extracts[0].schema, 6), checkpoint)
    listed = []
    monkeypatch.setattr(type(spark.catalog), "refreshTable", lambda _, name: listed.append(name))
    read = type(publisher).read
    monkeypatch.setattr(type(publisher), "read", lambda self, name: listed.append(name) or read(self, name))
    for i in range(6, 9):
        land(extracts[i % 3], landing, i)
    got = payroll.stream_history(publisher, payroll.read_landings(spark, landing, extracts[0].schema, 1), checkpoint)
    assert len(os.listdir(f"{checkpoint}/commits")) >= 4
    assert listed == ["nyc_history"]
    everything = extracts[0].unionByName(extracts[1]).unionByName(extracts[2])
    assert got.count() == 3 * cleaning.clean_nyc_history_rows(everything).count()


def test_running_budget_counts_each_row_once(spark, publisher, folders):
    landing, checkpoint = folders
    extracts = payroll_extracts(spark)
    schema = extracts[0].schema
    land(extracts[0], landing, 0)
    land(extracts[1], landing, 1)
    payroll.stream_budget(publisher, payroll.read_landings(spark, landing, schema, 1), checkpoint)
    land(extracts[2], landing, 2)
    got = payroll.stream_budget(publisher, payroll.read_landings(spark, landing, schema, 1), checkpoint)
    rows = {r.Year: (r.total_salary, r.headcount) for r in got.collect()}
    assert rows == {2014: (82000, 2), 2018: (58000, 1), 2019: (250000, 4)}


def test_running_headcount_groups_nulls_and_keeps_rows_without_salary(spark, publisher, folders):
    landing, checkpoint = folders
    extracts = payroll_extracts(spark)
    for i, e in enumerate(extracts):
        land(e, landing, i)
    got = payroll.stream_headcount(publisher, payroll.read_landings(spark, landing, extracts[0].schema, 1), checkpoint)
    rows = {(r.Year, r.Department): (r.headcount, r.employees) for r in got.collect()}
    assert rows[("2014", "FIRE DEPARTMENT")] == (0, 1)
    assert rows[("2014", "POLICE DEPARTMENT")] == (2, 2)


@pytest.mark.parametrize("stream", ["stream-headcount", "stream-budget"])
def test_small_extracts_share_a_micro_batch(spark, publisher, folders, stream, capsys):
    from civicpay.__main__ import main

    landing, checkpoint = folders
    for i, e in enumerate(payroll_extracts(spark)):
        land(e, landing, i)
    args = [stream, "--landing", landing, "--checkpoint", checkpoint, "--root", publisher.root, "--database", publisher.database]
    assert main(args) == 0
    assert [f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()] == ["0"]
    (table,) = {payroll.HEADCOUNT_TABLE, payroll.BUDGET_TABLE} & {t.name for t in spark.catalog.listTables(publisher.database)}
    assert publisher.read(table).agg({"headcount": "sum"}).first()[0] == 7


@pytest.mark.parametrize("stream", [payroll.stream_budget, payroll.stream_headcount])
def test_running_totals_keep_their_state_in_few_partitions(spark, publisher, folders, stream):
    landing, checkpoint = folders
    extracts = payroll_extracts(spark)
    for i, e in enumerate(extracts):
        land(e, landing, i)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        got = stream(publisher, payroll.read_landings(spark, landing, extracts[0].schema), checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([f for f in os.listdir(f"{checkpoint}/state/0") if f.isdigit()]) == payroll.STATE_PARTITIONS
    assert got.agg({"headcount": "sum"}).first()[0] == 7


def test_latest_postings_stream_ignores_late_older_versions(spark, publisher, folders):
    # Invented versions: an older version of job 7 lands after its newer one.
    landing, checkpoint = folders
    newer = posting_versions(spark, [(7, "External", "2020-05-01T00:00:00.000", dt.datetime(2020, 5, 2), "900")])
    older = posting_versions(
        spark,
        [
            (7, "External", "2019-05-01T00:00:00.000", dt.datetime(2021, 1, 1), "100"),
            (8, "Internal", None, dt.datetime(2021, 1, 1), "50"),
        ],
    )
    land(newer, landing, 0)
    streaming_postings.stream_latest(publisher, payroll.read_landings(spark, landing, newer.schema, 1), checkpoint)
    land(older, landing, 1)
    got = streaming_postings.stream_latest(publisher, payroll.read_landings(spark, landing, newer.schema, 1), checkpoint)
    rows = {(r.job_id, r.posting_type): r.salary_range_from for r in got.collect()}
    assert rows == {(7, "External"): "900", (8, "Internal"): "50"}
    batch = postings.newest_versions(newer.unionByName(older))
    assert same_rows(got.select(*postings.MERGED_COLUMNS).toPandas(), batch.select(*postings.MERGED_COLUMNS).toPandas())[0]


def test_command_line_runs_a_stream(spark, publisher, folders, capsys):
    from civicpay.__main__ import main

    landing, checkpoint = folders
    extracts = payroll_extracts(spark)
    for i, e in enumerate(extracts):
        land(e, landing, i)
    args = ["stream-budget", "--landing", landing, "--checkpoint", checkpoint,
            "--root", publisher.root, "--database", publisher.database]
    assert main(args) == 0
    assert main(args) == 0
    rows = {r.Year: (r.total_salary, r.headcount) for r in publisher.read("nyc_budget_by_year_streamed").collect()}
    assert rows == {2014: (82000, 2), 2018: (58000, 1), 2019: (250000, 4)}


def test_batch_reload_and_stream_share_one_history(spark, publisher, folders):
    from civicpay.plans import jobs

    landing, checkpoint = folders
    extracts = payroll_extracts(spark)
    publisher.publish(jobs.delivered_nyc_rows(extracts[0]).drop("in_year"), "nyc_history", partition_by=("Year", "delivery"))
    land(extracts[1], landing, 0)
    got = payroll.stream_history(publisher, payroll.read_landings(spark, landing, extracts[0].schema, 1), checkpoint)
    both = extracts[0].unionByName(extracts[1])
    assert same_rows(got.toPandas(), cleaning.clean_nyc_history_rows(both).toPandas())[0]
    # The same files from a new checkpoint, as after its loss, change nothing.
    again = payroll.stream_history(publisher, payroll.read_landings(spark, landing, extracts[0].schema, 1), f"{checkpoint}-new")
    assert again.count() == cleaning.clean_nyc_history_rows(both).count()
    # Reloading a year replaces its rows whichever way they came.
    reloaded = jobs.reload_year(publisher, extracts[1], "2019")
    assert same_rows(reloaded.toPandas(), cleaning.clean_nyc_history_rows(both).toPandas())[0]
