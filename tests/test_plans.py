"""Physical plans: what runs where, and how often the inputs are scanned."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from civicpay.plans import cleaning, dashboard, harmonize, profiling, trends, workforce


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


ALL_QUERIES = [
    cleaning.clean_chicago, cleaning.clean_nyc_history, cleaning.clean_nyc_2019, cleaning.clean_nyc_postings,
    cleaning.raw_column_quality, harmonize.harmonize_nyc, harmonize.department_crosswalk,
    harmonize.shared_departments, harmonize.department_keyword_candidates,
    
    dashboard.highest_paid_nyc, dashboard.avg_salary_by_year,
    
    profiling.profile_datasets, trends.salary_trend_by_agency, trends.forecast_budget_next_year,
    trends.title_pay_growth, cleaning.landing_lag_by_year, workforce.overtime_by_agency_year,
    workforce.pay_by_borough_year, workforce.chicago_hourly_rates, workforce.posting_salary_revisions,
    workforce.salary_by_tenure,
]


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_the_plan(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", text)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(cleaning.clean_nyc_2019(spark, sf001))
    assert "EqualTo(fiscal_year,2019)" in text
    assert "EqualTo(leave_status_as_of_june_30,ACTIVE)" in text
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(c.split(":")[0] for c in read_schema.split(",")) == sorted(
        ["fiscal_year", "agency_name", "title_description", "leave_status_as_of_june_30", "base_salary", "pay_basis"]
    )


def test_flagship_shuffles_once(spark, sf001):
    text = plan(dashboard.avg_salary_by_department(spark, sf001))
    assert len(re.findall(r"Exchange", text.split("\n\n")[0])) == 1


def test_profile_scans_each_input_once(spark, sf001):
    text = plan(profiling.profile_datasets(spark, sf001))
    tree = text.split("\n\n")[0]
    assert len(re.findall(r"Scan parquet", tree)) == 3


def test_shared_departments_broadcast_the_department_set(spark, sf001):
    text = plan(harmonize.shared_departments(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_rule_names_stay_in_generated_code(spark, sf001):
    text = plan(harmonize.harmonize_nyc(spark, sf001))
    tree = text.split("\n\n")[0]
    # Every operator of the stage, the rule generator and the filter on its output included, is
    # compiled: the tree marks each with `*`.
    assert "* Generate" in tree and "* Filter" in tree
    assert all(line.strip(" +-:").startswith("*") for line in tree.splitlines()[1:] if "Scan parquet" not in line)
    assert "inline(" in text and "transform(" not in text
