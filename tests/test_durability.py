"""Published results, change detection and reads that later jobs rely on."""

from __future__ import annotations

import os

from civicpay.plans import cleaning, jobs, postings, profiling
from civicpay.sources import tables
from civicpay.sources.staging import materialize, temporary_stages


def test_earlier_results_read_after_republishing(spark, publisher):
    first = publisher.publish(spark.range(3), "numbers", csv=False)
    for n in range(4, 9):
        publisher.publish(spark.range(n), "numbers", csv=False)
    assert first.count() == 3 and publisher.read("numbers").count() == 8


def test_a_table_is_not_complete_before_its_csv_copy(spark, publisher, monkeypatch):
    def stopped(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(publisher, "export_csv", stopped)
    try:
        publisher.publish(spark.range(3), "numbers", source="s")
    except KeyboardInterrupt:
        pass
    assert publisher.built_from("numbers") is None


def test_a_corrected_file_of_equal_size_in_a_subfolder_is_noticed(spark, scratch):
    folder = os.path.join(scratch, "changed", "nyc_payroll.parquet", "part=1")
    os.makedirs(folder)
    file = os.path.join(folder, "rows.parquet")
    seen = set()
    for text, time in (("old", 1_000_000), ("new", 2_000_000)):
        with open(file, "w") as out:
            out.write(text)
        os.utime(file, (time, time))
        os.utime(os.path.dirname(folder), (1, 1))
        seen.add(tables.input_fingerprint(spark, os.path.join(scratch, "changed"), ("nyc_payroll",)))
    assert len(seen) == 2


def test_merging_returns_the_postings_of_the_given_extract(spark, sf001, sf01, publisher):
    postings.merge_postings(spark, sf01, publisher)
    got = {(r.job_id, r.posting_type) for r in postings.merge_postings(spark, sf001, publisher).collect()}
    own = tables.nyc_postings(spark, sf001).select("job_id", "posting_type").distinct().collect()
    assert got == {(r.job_id, r.posting_type) for r in own}


def test_plans_read_and_compute_only_what_they_return(spark, sf001):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "job_description" not in plan(postings.open_positions_by_year(spark, sf001))
    assert "Expand" not in plan(profiling.retention_counts(spark, sf001))


def test_reloading_a_year_without_rows_empties_that_year_only(spark, sf001, publisher):
    raw = tables.nyc_payroll(spark, sf001)
    history = jobs.reload_payroll_year(spark, sf001, publisher)
    others = history.where("Year != '2019'").count()
    jobs.reload_year(publisher, raw.where("fiscal_year != '2019'"), "2019")
    after = publisher.read("nyc_history")
    assert after.where("Year = '2019'").count() == 0 and after.where("Year != '2019'").count() == others


def test_a_partition_is_not_written_by_every_task(spark, publisher):
    rows = spark.range(0, 4000, 1, 16).selectExpr("id", "cast(2015 + id % 4 as string) Year")
    table = publisher.publish(rows, "rows_by_year", partition_by=("Year",), csv=False)
    assert table.count() == 4000 and len(table.inputFiles()) == 4


def test_column_quality_tells_long_values_apart_and_has_rows_for_an_empty_table(spark):
    long = "x" * 500
    rows = spark.createDataFrame([(long + "a", " "), (long + "b", None), (long + "b", "y"), (None, " " * 90)], "a string, b string")
    got = {r.column_name: tuple(r)[2:] for r in cleaning.column_quality(rows, "t").collect()}
    assert got == {"a": (4, 1, 0, 2), "b": (4, 1, 2, 3)}
    assert {tuple(r) for r in cleaning.column_quality(rows.limit(0), "t").collect()} == {("t", c, 0, 0, 0, 0) for c in "ab"}


def test_temporary_stages_go_and_kept_ones_stay(spark):
    with temporary_stages(spark):
        inner = materialize(spark.range(5))
        with temporary_stages(spark):
            materialize(spark.range(3))
        kept = materialize(inner.where("id > 1"), keep=True)
        paths = [df.inputFiles()[0].removeprefix("file://") for df in (inner, kept)]
    assert kept.count() == 3
    assert [os.path.exists(os.path.dirname(p)) for p in paths] == [False, True]
