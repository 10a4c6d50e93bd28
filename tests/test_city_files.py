"""The cities' CSV files: headers, odd values and the cleaning job on top. All rows are made up."""

from __future__ import annotations

import os
import uuid

import pytest

from civicpay.plans import jobs
from tests.fixture_tables import NYC_ROWS
from tests.oracle_support import same_rows

CHICAGO = '''Name,Job Titles,Department,Full or Part-Time,Salary or Hourly,Annual Salary
"DOE,  JANE","POLICE ""OFFICER""",POLICE,F,Salary,80000.99
"DOE,  JOHN","  CLERK
II ",LAW,F,Salary,50000
"DOE,  JIM",,"",F,Salary,40000
"DOE,  JIM",,"",F,Salary,40000
'''
NYC = "Pay Basis,Base Salary,Leave Status as of June 30,Title Description,Agency Name,Fiscal Year\n" + "".join(
    f"{pb},{salary or ''},{status},{title},{agency},{year}\n" for year, agency, title, status, pb, salary in NYC_ROWS
)
POSTINGS = """Agency,Posting Date,Business Title,Salary Range From,Salary Range To,Full-Time/Part-Time indicator,Salary Frequency,# Of Positions
LAW DEPARTMENT,06/24/2016,Analyst,50000,60001,F,Annual,2
"""


@pytest.fixture()
def csv_dir(scratch):
    folder = os.path.join(scratch, f"city-{uuid.uuid4().hex}")
    os.makedirs(folder)
    for name, text in (("chicago_payroll", CHICAGO), ("nyc_payroll", NYC), ("nyc_postings", POSTINGS)):
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as file:
            file.write(text)
    return folder


def rewrite(folder: str, name: str, old: str, new: str) -> None:
    path = os.path.join(folder, f"{name}.csv")
    with open(path, newline="") as file:
        text = file.read()
    assert old in text
    with open(path, "w", newline="") as file:
        file.write(text.replace(old, new))


def test_values_land_unchanged_and_are_cleaned_from_the_landed_tables(spark, publisher, csv_dir):
    got = {(r.dataset, r.Year, r.Department, r.Title, r.Salary) for r in jobs.clean_city_csv_files(spark, csv_dir, publisher).collect()}
    landed = publisher.read("raw_chicago_payroll").collect()
    assert sorted(((r.job_titles, r.department) for r in landed), key=str) == sorted([('POLICE "OFFICER"', "POLICE"), ("  CLERK\nII ", "LAW"), (None, ""), (None, "")], key=str)
    assert publisher.read("raw_nyc_postings").first().of_positions == "2"
    assert ("chicago", None, "POLICE", 'POLICE "OFFICER"', 80000.0) in got and ("chicago", None, "LAW", "CLERK\nII", 50000.0) in got
    assert ("nyc_jobs", "2016", "LAW DEPARTMENT", "Analyst", 55000.5) in got
    assert publisher.read("chicago").count() == 4 and publisher.read("nyc_history").count() == 5 and publisher.read("nyc").count() == 4


def test_a_record_with_too_few_fields_stops_the_landing(spark, publisher, csv_dir):
    rewrite(csv_dir, "chicago_payroll", "POLICE,F,Salary,80000.99", "POLICE,F")
    with pytest.raises(Exception, match="(?i)malformed"):
        jobs.clean_city_csv_files(spark, csv_dir, publisher)
    assert not publisher.exists("raw_chicago_payroll")


def test_only_changed_files_are_landed_again(spark, publisher, csv_dir):
    first = jobs.clean_city_csv_files(spark, csv_dir, publisher).toPandas()
    before = {name: publisher.location(f"raw_{name}") for name in ("chicago_payroll", "nyc_payroll")}
    assert same_rows(jobs.clean_city_csv_files(spark, csv_dir, publisher).toPandas(), first)[0]
    rewrite(csv_dir, "chicago_payroll", "50000", "51000")
    again = jobs.clean_city_csv_files(spark, csv_dir, publisher)
    assert again.where("Salary = 51000").count() == 1
    assert publisher.location("raw_nyc_payroll") == before["nyc_payroll"]
    assert publisher.location("raw_chicago_payroll") != before["chicago_payroll"]
