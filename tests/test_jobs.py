"""The end-to-end jobs: publishing, reruns, restarts, reloads, upserts and landing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from civicpay.plans import cleaning, dashboard, harmonize, jobs, postings, profiling
from tests.fixture_tables import NYC_ROWS, nyc_frame, posting_versions, write_data_dir
from tests.oracle_support import same_rows


@pytest.fixture(scope="module")
def fixture_dir(spark, scratch, sf001):
    return write_data_dir(spark, os.path.join(scratch, "job_rows"), sf001)


def as_pandas(df):
    return df.toPandas()


def test_publish_round_trip_and_csv_copy(spark, publisher, sf001):
    df = cleaning.clean_chicago(spark, sf001)
    out = publisher.publish(df, "chicago")
    assert same_rows(as_pandas(out), as_pandas(df))[0]
    csv = spark.read.option("header", True).csv(publisher.csv_dir("chicago"))
    assert csv.count() == df.count()
    again = publisher.publish(df, "chicago")
    assert again.count() == df.count()


def test_cleaning_job_publishes_four_tables(spark, publisher, fixture_dir):
    out = jobs.run_cleaning_job(spark, fixture_dir, publisher)
    assert {k: v.count() for k, v in out.items()} == {"chicago": 9, "nyc": 4, "nyc_history": 5, "nyc_jobs": 5}
    history_dirs = os.listdir(publisher.location("nyc_history").replace("file:", ""))
    assert {"Year=2018", "Year=2019"} <= set(history_dirs)
    assert publisher.read("nyc_history").schema["Year"].dataType.simpleString() == "string"
    for name in jobs.CLEANED_DATASETS:
        assert os.path.isdir(publisher.csv_dir(name).replace("file:", ""))


@pytest.mark.parametrize("stop_after", ["read_nyc_payroll", "nyc_history", "nyc", "chicago", "nyc_jobs"])
def test_restart_after_stop_equals_one_run(spark, publisher, fixture_dir, stop_after):
    once = jobs.clean_all_sources(spark, fixture_dir)
    resumed = jobs.resume_clean_after_stop(spark, fixture_dir, publisher, stop_after=stop_after)
    ok, detail = same_rows(as_pandas(resumed), as_pandas(once))
    assert ok, detail


def test_reload_replaces_one_year_only(spark, publisher, sf001):
    raw = spark.read.parquet(f"{sf001}/nyc_payroll.parquet")
    history = cleaning.clean_nyc_history_rows(raw)
    # Publish a history whose 2019 rows are missing and whose 2018 rows are halved.
    stale = history.filter(F.col("Year") != "2019").filter(
        (F.col("Year") != "2018") | (F.xxhash64("Department", "Title", "Salary") % 2 == 0)
    ).unionByName(history.filter(F.col("Year").isNull()))
    publisher.publish(stale, "nyc_history", partition_by=("Year",), csv=False)
    jobs.reload_year(publisher, raw, "2019")
    after = jobs.reload_year(publisher, raw, "2019")
    expected = stale.unionByName(history.filter(F.col("Year") == "2019"))
    ok, detail = same_rows(as_pandas(after), as_pandas(expected))
    assert ok, detail


def test_reload_query_equals_clean_history(spark, publisher, sf001):
    got = jobs.reload_payroll_year(spark, sf001, publisher)
    ok, detail = same_rows(as_pandas(got), as_pandas(cleaning.clean_nyc_history(spark, sf001)))
    assert ok, detail


def test_merge_keeps_newest_version_whatever_the_arrival_order(spark, publisher):
    # Invented posting versions: job 1 has two dated versions of each type, job 2 a tie on time.
    versions = posting_versions(
        spark,
        [
            (1, "External", "2019-01-01T00:00:00.000", dt.datetime(2019, 1, 2), "100"),
            (1, "External", "2019-06-01T00:00:00.000", dt.datetime(2019, 6, 2), "200"),
            (1, "Internal", None, dt.datetime(2019, 7, 1), "300"),
            (1, "Internal", "2019-02-01T00:00:00.000", dt.datetime(2019, 2, 2), "400"),
            (2, "External", "2019-03-01T00:00:00.000", dt.datetime(2019, 3, 1), "500"),
            (2, "External", "2019-03-01T00:00:00.000", dt.datetime(2019, 3, 5), "600"),
        ],
    )
    newer = versions.filter(F.col("salary_range_from").isin("200", "300", "500"))
    late_older = versions.filter(~F.col("salary_range_from").isin("200", "300", "500"))
    postings.merge_into(publisher, newer)
    merged = postings.merge_into(publisher, late_older)
    again = postings.merge_into(publisher, late_older)
    want = {(1, "External"): "200", (1, "Internal"): "400", (2, "External"): "600"}
    for table in (merged, again):
        got = {(r.job_id, r.posting_type): r.salary_range_from for r in table.collect()}
        assert got == want


def test_ingest_refuses_a_source_missing_a_column(spark, publisher, scratch, sf001):
    root = os.path.join(scratch, "ingest_rows")
    nyc = nyc_frame(spark).drop("pay_basis")
    write_data_dir(spark, root, sf001, nyc=nyc)
    summary = {r.table_name: (r.rows, list(r.missing_columns)) for r in jobs.ingest_raw_extracts(spark, root, publisher).collect()}
    assert summary["nyc_payroll"] == (len(NYC_ROWS), ["pay_basis"])
    assert summary["chicago_payroll"][1] == []
    assert not publisher.exists("raw_nyc_payroll")
    assert publisher.read("raw_chicago_payroll").count() == summary["chicago_payroll"][0]


def test_comparison_job_side_tables(spark, publisher, fixture_dir):
    out = jobs.run_comparison_job(spark, fixture_dir, publisher)
    assert same_rows(as_pandas(out["chicago_departments_cleaned"]), as_pandas(harmonize.harmonize_chicago(spark, fixture_dir)))[0]
    assert publisher.read("chicago_police_officer").count() == 3
    stats = publisher.read("chicago_police_officer_stats").first()
    assert (stats.number, stats.average, stats.std) == (2, 90000.0, 10000.0)
    assert [tuple(r) for r in publisher.read("departments").orderBy("City", "DepartmentName").collect()] == [
        ("Chicago", "EMERGENCY"), ("Chicago", "FIRE"), ("Chicago", "LAW"), ("Chicago", "POLICE"),
        ("NYC", "FIRE"), ("NYC", "POLICE"),
    ]


def test_profile_job_writes_eleven_lines(spark, publisher, fixture_dir):
    profiling.profile_sources(spark, fixture_dir, publisher)
    lines = [r.value for r in spark.read.text(f"{publisher.root}/text/profile_report").collect()]
    assert len(lines) == 11
    assert lines[0].startswith("The Chicago payroll extract has 13 rows; 9 remain")


def test_dashboard_refresh_matches_each_worksheet_query(spark, publisher, sf001):
    sheets = jobs.refresh_dashboard(spark, sf001, publisher)
    assert sheets.select("worksheet").distinct().count() == 17
    got = {
        (r.DepartmentName, r.City): r.value
        for r in sheets.filter(F.col("worksheet") == "avg_salary_by_department").collect()
    }
    want = {(r.DepartmentName, r.City): r.avg_salary for r in dashboard.avg_salary_by_department(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-6 * max(1.0, abs(v))
    high = {(r.DepartmentName, r.Title, r.value) for r in sheets.filter(F.col("worksheet") == "highest_paid_nyc").collect()}
    assert high == {(r.DepartmentName, r.Title, float(r.Salary)) for r in dashboard.highest_paid_nyc(spark, sf001).collect()}


def test_dashboard_reuses_tables_built_from_the_same_files(spark, publisher, fixture_dir, sf001):
    jobs.run_cleaning_job(spark, fixture_dir, publisher)
    jobs.run_comparison_job(spark, fixture_dir, publisher)
    before = publisher.location("combined")
    jobs.refresh_dashboard(spark, fixture_dir, publisher)
    assert publisher.location("combined") == before
    # Other input files: the tables are rebuilt from them.
    jobs.refresh_dashboard(spark, sf001, publisher)
    assert publisher.location("combined") != before
    assert publisher.read("combined").count() == harmonize.combined_rows(spark, sf001).count()


def test_a_write_that_fails_part_way_leaves_the_table_whole(spark, publisher):
    good = spark.range(0, 1000).withColumn("v", F.col("id") * 2)
    publisher.publish(good, "numbers", csv=False)
    # A job that fails in one task after other tasks have written their files.
    failing = spark.range(0, 1000, numPartitions=8).withColumn(
        "v", F.when(F.col("id") == 900, F.raise_error(F.lit("stopped"))).otherwise(F.col("id") * 3)
    )
    versions_before = set(os.listdir(publisher.table_dir("numbers").replace("file:", "")))
    with pytest.raises(Exception):
        publisher.publish(failing, "numbers", csv=False)
    # The failed attempt's folder is gone; the published version is untouched.
    assert set(os.listdir(publisher.table_dir("numbers").replace("file:", ""))) == versions_before
    back = publisher.read("numbers")
    assert back.count() == 1000 and back.agg(F.sum("v")).first()[0] == sum(i * 2 for i in range(1000))
    rerun = publisher.publish(spark.range(0, 1000).withColumn("v", F.col("id") * 3), "numbers", csv=False)
    assert rerun.count() == 1000 and rerun.agg(F.sum("v")).first()[0] == sum(i * 3 for i in range(1000))


@pytest.mark.parametrize("data_set", ["odd", "sf0.01"])
def test_cleaning_job_matches_expected_sql(spark, publisher, data_root, data_set):
    from tests.oracle_support import duck

    data_dir = os.path.join(data_root, data_set)
    got = jobs.clean_all_sources(spark, data_dir, publisher)
    ok, detail = same_rows(got.toPandas(), duck(data_dir).execute(jobs.CLEAN_ALL_SOURCES_SQL).df())
    assert ok, detail


def test_ingest_does_not_copy_an_unchanged_extract_twice(spark, publisher, sf001):
    first = {r.table_name: r.rows for r in jobs.ingest_raw_extracts(spark, sf001, publisher).collect()}
    before = publisher.location("raw_nyc_payroll")
    again = {r.table_name: r.rows for r in jobs.ingest_raw_extracts(spark, sf001, publisher).collect()}
    assert again == first
    assert publisher.location("raw_nyc_payroll") == before
    raw = spark.read.parquet(f"{sf001}/nyc_payroll.parquet")
    assert same_rows(publisher.read("raw_nyc_payroll").toPandas(), raw.toPandas())[0]


def test_restart_keeps_tables_the_stopped_run_finished(spark, publisher, fixture_dir):
    seen = {}

    def stop(step):
        if step == "nyc":
            seen["history"] = publisher.location("nyc_history")
            raise jobs.StopRequested(step)

    with pytest.raises(jobs.StopRequested):
        jobs.run_cleaning_job(spark, fixture_dir, publisher, on_step=stop)
    jobs.run_cleaning_job(spark, fixture_dir, publisher, resume=True)
    assert publisher.location("nyc_history") == seen["history"]
    assert {name: publisher.read(name).count() for name in jobs.CLEANED_DATASETS} == {
        "chicago": 9, "nyc": 4, "nyc_history": 5, "nyc_jobs": 5
    }
