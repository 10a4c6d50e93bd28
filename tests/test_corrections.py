"""Correction files taken into the published tables. The file rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from civicpay.plans import corrections, jobs
from civicpay.sources import tables
from civicpay.sources.catalog import DELIVERY
from tests.fixture_tables import nyc_frame, write_data_dir
from tests.oracle_support import duck, same_rows

DERIVED = ("departments", "nyc_police_officer", "nyc_police_officer_stats", "chicago_police_officer_stats")


def correction(spark, name: str, year: str, salary: str):
    row = (year, "POLICE DEPARTMENT", "POLICE OFFICER", "ACTIVE", "per Annum", salary)
    return nyc_frame(spark, [row, row], f"payroll_corrections_{name}.csv", dt.datetime(2021, 1, 1))


@pytest.mark.parametrize("data_set", ["odd", "sf0.01"])
def test_changes_by_year_equal_the_expected_sql(spark, publisher, data_root, data_set):
    data_dir = os.path.join(data_root, data_set)
    got = corrections.apply_payroll_corrections(spark, data_dir, publisher).toPandas()
    ok, detail = same_rows(got, duck(data_dir).execute(corrections.APPLY_PAYROLL_CORRECTIONS_SQL).df())
    assert ok, detail


def test_files_in_any_order_and_delivered_twice_equal_a_complete_run(spark, publisher, scratch, sf001):
    late = [correction(spark, "2019", "2019", "70000"), correction(spark, "2015", "2015", "50000"), correction(spark, "x", "2019", "n/a")]
    regular = nyc_frame(spark)
    data_dir = write_data_dir(spark, os.path.join(scratch, "corrected"), sf001, nyc=regular.union(late[0]).union(late[1]).union(late[2]))
    rules = tables.department_rules(spark, data_dir)
    raw = {name: tables.read_source(spark, data_dir, name) for name in tables.RAW_EXTRACTS} | {tables.NYC_PAYROLL: regular}
    jobs.publish_cleaned(publisher, raw, None)
    jobs.publish_comparison(publisher, raw, rules, None)
    first = publisher.read("combined").where(f"{DELIVERY} = 'yearly_extracts'").count()
    for files in (late[2], late[0], late[1].union(late[0]), regular):
        corrections.take_in_corrections(publisher, files, rules)
    names = (*corrections.CORRECTED_TABLES, *DERIVED)
    after = {name: publisher.read(name).toPandas() for name in names}
    assert len(after["combined"]) == first + 4
    csv = spark.read.option("header", True).csv(publisher.csv_dir("nyc_history"))
    assert csv.count() == len(after["nyc_history"]) and DELIVERY not in csv.columns
    jobs.run_cleaning_job(spark, data_dir, publisher)
    jobs.run_comparison_job(spark, data_dir, publisher)
    for name in names:
        ok, detail = same_rows(after[name], publisher.read(name).toPandas())
        assert ok, (name, detail)


def test_only_tables_with_deliveries_take_some_in(spark, publisher):
    publisher.publish(spark.range(3).selectExpr("id", "'2019' as Year"), "by_year", partition_by=("Year",), csv=False)
    with pytest.raises(ValueError, match=DELIVERY):
        publisher.take_in(spark.range(1).selectExpr("id", "'2019' as Year"), "by_year")
    assert publisher.read("by_year").count() == 3
