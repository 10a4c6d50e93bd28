"""Small raw tables built by the tests, with the extracts' schemas.

The rows are invented for the tests. Each table is written as Parquet into a data folder
together with a copy of the department rules, so the queries run on it as on real data.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

NYC_PAYROLL_SCHEMA = (
    "fiscal_year string, payroll_number string, agency_name string, last_name string, first_name string, "
    "mid_init string, agency_start_date string, work_location_borough string, title_description string, "
    "leave_status_as_of_june_30 string, base_salary string, pay_basis string, regular_hours string, "
    "regular_gross_paid string, ot_hours string, total_ot_paid string, total_other_pay string, "
    "source_file string, landed_at timestamp"
)
CHICAGO_PAYROLL_SCHEMA = (
    "name string, job_titles string, department string, full_or_part_time string, salary_or_hourly string, "
    "typical_hours string, annual_salary string, hourly_rate string"
)
NYC_POSTINGS_SCHEMA = (
    "job_id bigint, agency string, posting_type string, number_of_positions string, business_title string, "
    "civil_service_title string, title_code_no string, level string, job_category string, "
    "full_time_part_time_indicator string, career_level string, salary_range_from string, "
    "salary_range_to string, salary_frequency string, work_location string, job_description string, "
    "minimum_qual_requirements string, posting_date string, post_until string, posting_updated string, "
    "process_date string, landed_at timestamp"
)

LANDED = dt.datetime(2019, 9, 1, 0, 0, 0)

# (department, job_titles, full_or_part_time, salary_or_hourly, annual_salary)
CHICAGO_ROWS = [
    ("POLICE", "POLICE OFFICER", "F", "Salary", "80000.99"),
    ("POLICE", "POLICE OFFICER (DETECTIVE)", "F", "Salary", "100000"),
    ("POLICE", "POLICE OFFICER", "F", "Salary", "$90,000"),
    ("POLICE", "SERGEANT", "F", "Salary", "120000"),
    ("FIRE", "COMMISSIONER", "F", "Salary", "120000"),
    ("OEMC", "CLERK", "F", "Salary", "50000"),
    ("OEMC", "CLERK", "F", "Salary", "50000"),
    ("LAW", "CLERK", "F", "Salary", "n/a"),
    ("AVIATION", None, "F", "Salary", "40000"),
    ("FIRE", "CLERK", "P", "Salary", "30000"),
    ("FIRE", "CLERK", "F", "Hourly", "30000"),
    ("FIRE", "CLERK", "F", "Salary", "null"),
    ("FIRE", "CLERK", "F", "Salary", None),
]

# (fiscal_year, agency_name, title_description, leave_status, pay_basis, base_salary)
NYC_ROWS = [
    ("2019", "POLICE DEPARTMENT", "POLICE OFFICER", "ACTIVE", "per Annum", "60000.00"),
    ("2019", "FIRE DEPARTMENT", "FIREFIGHTER", "ACTIVE", "per Annum", "90000.50"),
    ("2019", "NYC POLICE PENSION FUND", "CLERK", "ACTIVE", "per Annum", "45000"),
    ("2019", "ADMIN TRIALS AND HEARINGS", "CLERK", "ACTIVE", "per Annum", "55000"),
    ("2018", "POLICE DEPARTMENT", "POLICE OFFICER", "ACTIVE", "per Annum", "58000"),
    ("2019", "POLICE DEPARTMENT", "POLICE OFFICER", "CEASED", "per Annum", "70000"),
    ("2019", "LAW DEPARTMENT", "CLERK", "ACTIVE", "per Hour", "25.50"),
    ("2019", "LAW DEPARTMENT", "CLERK", "ACTIVE", "per Annum", None),
]

# (posting_date, agency, business_title, from, to, ft_pt, frequency)
POSTING_ROWS = [
    ("06/24/2016", "LAW DEPARTMENT", "Analyst", "50000", "60001", "F", "Annual"),
    ("1/2/20", "LAW DEPARTMENT", "Counsel", "80000", "100000", "F", "Annual"),
    ("03/01/2020", "LAW DEPARTMENT", "Clerk", "40000", None, "F", "Annual"),
    ("12/31/2015", "FIRE DEPARTMENT", "Clerk", "30000", "40000", "F", "Annual"),
    ("unknown", "FIRE DEPARTMENT", "Clerk", "30000", "50000", "F", "Annual"),
    ("03/01/2019", "FIRE DEPARTMENT", "Aide", "15", "20", "F", "Hourly"),
    ("03/01/2019", "FIRE DEPARTMENT", "Aide", "30000", "40000", None, "Annual"),
]


def chicago_frame(spark: SparkSession, rows=CHICAGO_ROWS):
    full = [(f"DOE,  JANE {i}", t, d, ft, sh, None, s, None) for i, (d, t, ft, sh, s) in enumerate(rows)]
    return spark.createDataFrame(full, CHICAGO_PAYROLL_SCHEMA)


def nyc_frame(spark: SparkSession, rows=NYC_ROWS, source_file="citywide_payroll_fy2019_000_1.csv", landed=LANDED):
    full = [
        (y, None, a, f"LAST{i}", f"FIRST{i}", None, "01/01/2010", "MANHATTAN", t, st, s, pb, "1820.00",
         s, "0", "0", "0", source_file, landed)
        for i, (y, a, t, st, pb, s) in enumerate(rows)
    ]
    return spark.createDataFrame(full, NYC_PAYROLL_SCHEMA)


def postings_frame(spark: SparkSession, rows=POSTING_ROWS):
    full = [
        (1000 + i, a, "External", "1", t, t.upper(), "00001", "0", "Legal", ft, "Experienced", lo, hi, fr,
         "100 CHURCH ST", "Invented description.", "Invented requirement.", pd, None,
         "2019-03-01T00:00:00.000", "03/01/2019", LANDED)
        for i, (pd, a, t, lo, hi, ft, fr) in enumerate(rows)
    ]
    return spark.createDataFrame(full, NYC_POSTINGS_SCHEMA)


def write_data_dir(spark: SparkSession, root: str, rules_dir: str, chicago=None, nyc=None, postings=None) -> str:
    """Write the three extracts and a copy of the department rules under `root`."""
    os.makedirs(root, exist_ok=True)
    (chicago if chicago is not None else chicago_frame(spark)).write.parquet(f"{root}/chicago_payroll.parquet")
    (nyc if nyc is not None else nyc_frame(spark)).write.parquet(f"{root}/nyc_payroll.parquet")
    (postings if postings is not None else postings_frame(spark)).write.parquet(f"{root}/nyc_postings.parquet")
    spark.read.parquet(f"{rules_dir}/department_rules.parquet").write.parquet(f"{root}/department_rules.parquet")
    return root


VERSION_SCHEMA = "job_id bigint, posting_type string, posting_updated string, landed_at timestamp, salary_range_from string"


def posting_versions(spark: SparkSession, rows):
    """Posting rows (job_id, posting_type, posting_updated, landed_at, salary_range_from); the
    other columns are copied from the first invented posting."""
    template = postings_frame(spark).first().asDict()
    given = spark.createDataFrame(rows, VERSION_SCHEMA)
    columns = postings_frame(spark).columns
    schema = dict(postings_frame(spark).dtypes)
    return given.select(
        *[F.col(c) if c in given.columns else F.lit(template[c]).cast(schema[c]).alias(c) for c in columns]
    )
