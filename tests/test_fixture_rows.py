"""Every cleaning, harmonizing and comparison query on a handful of rows with known answers."""

from __future__ import annotations

import math
import os

import pytest

from civicpay.plans import cleaning, dashboard, harmonize, profiling
from tests.fixture_tables import write_data_dir


@pytest.fixture(scope="module")
def fixture_dir(spark, scratch, sf001):
    return write_data_dir(spark, os.path.join(scratch, "fixture_rows"), sf001)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_cleaned_row_counts(spark, fixture_dir):
    counts = {r.dataset: (r.raw_rows, r.clean_rows) for r in profiling.retention_counts(spark, fixture_dir).collect()}
    assert counts == {"chicago": (13, 9), "nyc": (8, 4), "nyc_history": (8, 5), "nyc_jobs": (7, 5)}


def test_clean_chicago_keeps_malformed_salaries_as_null(spark, fixture_dir):
    got = rows(cleaning.clean_chicago(spark, fixture_dir), "Department", "Title", "Salary")
    assert ("POLICE", "POLICE OFFICER", 80000) in got
    assert ("POLICE", "POLICE OFFICER", None) in got
    assert ("LAW", "CLERK", None) in got
    assert got.count(("OEMC", "CLERK", 50000)) == 2
    assert ("AVIATION", None, 40000) in got


def test_clean_postings_years_and_midpoints(spark, fixture_dir):
    got = rows(cleaning.clean_nyc_postings(spark, fixture_dir), "Year", "Title", "Salary")
    assert sorted(got, key=str) == sorted(
        [("2016", "Analyst", 55000.5), ("2020", "Counsel", 90000.0), ("2020", "Clerk", None),
         ("2015", "Clerk", 35000.0), (None, "Clerk", 40000.0)],
        key=str,
    )


def test_profile_chicago_and_truncated_posting_mean(spark, fixture_dir):
    prof = {r.dataset: r for r in profiling.profile_datasets(spark, fixture_dir).collect()}
    c = prof["chicago"]
    assert (c.departments, c.titles, c.max_salary, c.min_salary, c.avg_salary) == (5, 6, 120000, 40000, 80000.0)
    assert prof["nyc_jobs"].avg_salary == 55000.0


def test_combined_rows(spark, fixture_dir):
    combined = harmonize.combined_rows(spark, fixture_dir)
    by_city = {r.City: r["count"] for r in combined.groupBy("City").count().collect()}
    assert by_city == {"Chicago": 8, "NYC": 2}


def test_shared_departments(spark, fixture_dir):
    got = harmonize.shared_departments(spark, fixture_dir)
    assert {r.DepartmentName for r in got.collect()} == {"POLICE", "FIRE"}
    assert got.count() == 7


def test_mean_by_department(spark, fixture_dir):
    got = {(r.DepartmentName, r.City): r.avg_salary for r in dashboard.avg_salary_by_department(spark, fixture_dir).collect()}
    assert got == {
        ("POLICE", "Chicago"): 100000.0, ("FIRE", "Chicago"): 120000.0, ("EMERGENCY", "Chicago"): 50000.0,
        ("LAW", "Chicago"): None, ("POLICE", "NYC"): 60000.0, ("FIRE", "NYC"): 90000.0,
    }


def test_headcount_counts_salaries(spark, fixture_dir):
    got = {r.DepartmentName: r.headcount for r in dashboard.headcount_chicago(spark, fixture_dir).collect()}
    assert got == {"POLICE": 3, "FIRE": 1, "EMERGENCY": 2, "LAW": 0}


def test_highest_paid_keeps_ties_and_lowest_ignores_nulls(spark, fixture_dir):
    high = rows(dashboard.highest_paid_chicago(spark, fixture_dir), "DepartmentName", "Title", "Salary")
    assert high == [("FIRE", "COMMISSIONER", 120000), ("POLICE", "SERGEANT", 120000)]
    low = rows(dashboard.lowest_paid_chicago(spark, fixture_dir), "DepartmentName", "Title", "Salary")
    assert low == [("EMERGENCY", "CLERK", 50000)]


def test_yearly_budget_and_posted_means(spark, fixture_dir):
    budget = {r.Year: r.total_salary for r in dashboard.budget_by_year(spark, fixture_dir).collect()}
    assert budget == {2018: 58000, 2019: 250000}
    posted = {r.Year: r.avg_salary for r in dashboard.avg_posted_salary_by_year(spark, fixture_dir).collect()}
    assert posted == {2016: 55000.5, 2020: 90000.0}
