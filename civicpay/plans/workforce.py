"""Workforce views beyond the salaried comparison: overtime, boroughs, hourly staff, revisions.

- `overtime_by_agency_year`: regular and overtime pay per NYC agency and fiscal year, over every
  payroll row (overtime is paid to hourly and seasonal staff too).
- `pay_by_borough_year`: salaried NYC pay per work borough and fiscal year.
- `chicago_hourly_rates`: the hourly part of the Chicago workforce, which the salaried
  comparison leaves out.
- `posting_salary_revisions`: posting versions whose salary midpoint changed from the version
  before.

Amounts are read as exact decimals (two places) and summed without rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpay.functions.amounts import PLAIN_DECIMAL_PATTERN, range_midpoint, whole_amount
from civicpay.functions.dates import four_digit_year, parse_version_time
from civicpay.functions.text import clean_text
from civicpay.plans import cleaning
from civicpay.plans.cleaning import ASCII_TRIM_SQL
from civicpay.plans.postings import POSTING_KEYS
from civicpay.sources import tables

MONEY = "decimal(18,2)"
WEEKS_PER_YEAR = 52
TENURE_BAND_YEARS = 5
# Start date the extracts use when the real one is unknown.
UNKNOWN_START_DATE = "01/01/1900"


def money(c: str) -> Column:
    """Exact amount of a plain decimal text (two places); other text gives null."""
    return F.when(F.col(c).rlike(PLAIN_DECIMAL_PATTERN), F.col(c).try_cast(MONEY))


def overtime(raw: DataFrame) -> DataFrame:
    rows = raw.select(
        four_digit_year(clean_text("fiscal_year")).alias("Year"),
        clean_text("agency_name").alias("Department"),
        money("regular_gross_paid").alias("regular"),
        money("total_ot_paid").alias("ot_paid"),
        money("ot_hours").alias("ot_hours"),
    ).filter(F.col("Year").isNotNull())
    agg = rows.groupBy("Year", "Department").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("regular").alias("regular_gross_paid"),
        F.sum("ot_paid").alias("total_ot_paid"),
        F.sum("ot_hours").alias("ot_hours"),
    )
    gross = F.col("regular_gross_paid") + F.col("total_ot_paid")
    share = F.try_divide(F.col("total_ot_paid").cast("double"), F.nullif(gross, F.lit(0)).cast("double"))
    return agg.withColumn("ot_share", share)


def borough_pay(raw: DataFrame) -> DataFrame:
    rows = raw.filter(cleaning.nyc_keep()).select(
        four_digit_year(clean_text("fiscal_year")).alias("Year"),
        F.upper(clean_text("work_location_borough")).alias("Borough"),
        whole_amount("base_salary").alias("Salary"),
    ).filter(F.col("Year").isNotNull())
    return rows.groupBy("Year", "Borough").agg(
        F.avg("Salary").alias("avg_salary"),
        F.count("Salary").alias("headcount"),
        F.count(F.lit(1)).alias("employees"),
    )


def hourly_rates(raw: DataFrame) -> DataFrame:
    rate = F.when(F.col("hourly_rate").rlike(PLAIN_DECIMAL_PATTERN), F.col("hourly_rate").try_cast("double"))
    hours = F.when(F.col("typical_hours").rlike(PLAIN_DECIMAL_PATTERN), F.col("typical_hours").try_cast("double"))
    rows = raw.filter(F.col("salary_or_hourly") == F.lit("Hourly")).select(
        clean_text("department").alias("Department"), rate.alias("rate"), hours.alias("hours")
    )
    return rows.groupBy("Department").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("rate").alias("rated"),
        F.avg("rate").alias("avg_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg("hours").alias("avg_typical_hours"),
        F.avg(F.col("rate") * F.col("hours") * F.lit(WEEKS_PER_YEAR)).alias("avg_annualized_pay"),
    )


def tenure_pay(raw: DataFrame, band_years: int = TENURE_BAND_YEARS) -> DataFrame:
    """Mean salary and headcount per fiscal year and band of completed service years.

    A fiscal year ends on June 30, so service completed by then is the year difference, less
    one when the start month is after June. Unknown, unreadable or later start dates give a
    null band, which is a group of its own.
    """
    start = F.when(
        F.col("agency_start_date") != F.lit(UNKNOWN_START_DATE), F.try_to_date("agency_start_date", "MM/dd/yyyy")
    )
    year = four_digit_year(clean_text("fiscal_year"))
    completed = year - F.year(start) - F.when(F.month(start) > F.lit(6), F.lit(1)).otherwise(F.lit(0))
    band = F.when(completed >= 0, (F.floor(completed / F.lit(band_years)) * F.lit(band_years)).cast("int"))
    rows = raw.filter(cleaning.nyc_keep()).select(
        year.alias("Year"), band.alias("tenure_band"), whole_amount("base_salary").alias("Salary")
    ).filter(F.col("Year").isNotNull())
    return rows.groupBy("Year", "tenure_band").agg(
        F.count("Salary").alias("headcount"), F.avg("Salary").alias("avg_salary")
    )


def salary_revisions(raw: DataFrame) -> DataFrame:
    """Versions whose midpoint differs from the previous version of the same posting.

    Versions are ordered by version time (missing first), then landing time; exact repeats of a
    version are one version. Windows are per posting, a handful of rows each.
    """
    versions = raw.select(
        *POSTING_KEYS,
        "agency",
        "posting_updated",
        "landed_at",
        range_midpoint("salary_range_from", "salary_range_to").alias("midpoint"),
    ).dropDuplicates()
    order = Window.partitionBy(*POSTING_KEYS).orderBy(parse_version_time("posting_updated").asc_nulls_first(), "landed_at", "midpoint")
    with_prev = versions.select(
        "*",
        F.lag("posting_updated").over(order).alias("previous_updated"),
        F.lag("midpoint").over(order).alias("previous_midpoint"),
        F.row_number().over(order).alias("version"),
    )
    changed = with_prev.filter((F.col("version") > 1) & ~F.col("midpoint").eqNullSafe(F.col("previous_midpoint")))
    return changed.select(
        *POSTING_KEYS,
        "agency",
        "version",
        "previous_updated",
        "posting_updated",
        "previous_midpoint",
        "midpoint",
        (F.col("midpoint") - F.col("previous_midpoint")).alias("change"),
    )


# Queries over a data directory -------------------------------------------------------------


def overtime_by_agency_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular and overtime pay, overtime hours and overtime share per NYC agency and year."""
    return overtime(tables.nyc_payroll(spark, data_dir))


def pay_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salaried pay and headcount per NYC work borough and fiscal year."""
    return borough_pay(tables.nyc_payroll(spark, data_dir))


def chicago_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rates, typical hours and annualized pay of Chicago hourly staff per department."""
    return hourly_rates(tables.chicago_payroll(spark, data_dir))


def salary_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaried NYC pay per fiscal year and five-year band of completed service."""
    return tenure_pay(tables.nyc_payroll(spark, data_dir))


def posting_salary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting versions whose salary midpoint changed from the version before."""
    return salary_revisions(tables.nyc_postings(spark, data_dir))


# Expected answers as DuckDB SQL ---------------------------------------------------------

_PLAIN = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _money_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_PLAIN}) THEN TRY_CAST({c} AS DECIMAL(18,2)) END"


def _year_sql() -> str:
    y = f"trim(fiscal_year, {ASCII_TRIM_SQL})"
    return f"CASE WHEN regexp_full_match({y}, '[0-9]{{4}}') THEN CAST({y} AS INTEGER) END"


OVERTIME_BY_AGENCY_YEAR_SQL = f"""
SELECT Year, Department, count(*) AS employees,
       CAST(sum(regular) AS DECIMAL(28,2)) AS regular_gross_paid,
       CAST(sum(ot_paid) AS DECIMAL(28,2)) AS total_ot_paid,
       CAST(sum(ot_hours) AS DECIMAL(28,2)) AS ot_hours,
       CAST(sum(ot_paid) AS DOUBLE) / nullif(CAST(sum(regular) + sum(ot_paid) AS DOUBLE), 0) AS ot_share
FROM (SELECT {_year_sql()} AS Year,
             nullif(trim(agency_name, {ASCII_TRIM_SQL}), '') AS Department,
             {_money_sql('regular_gross_paid')} AS regular,
             {_money_sql('total_ot_paid')} AS ot_paid,
             {_money_sql('ot_hours')} AS ot_hours
      FROM nyc_payroll)
WHERE Year IS NOT NULL
GROUP BY Year, Department
"""

PAY_BY_BOROUGH_YEAR_SQL = f"""
SELECT Year, Borough, avg(Salary) AS avg_salary, count(Salary) AS headcount, count(*) AS employees
FROM (SELECT {_year_sql()} AS Year,
             upper(nullif(trim(work_location_borough, {ASCII_TRIM_SQL}), '')) AS Borough,
             TRY_CAST(regexp_extract(base_salary, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS INTEGER) AS Salary
      FROM nyc_payroll
      WHERE leave_status_as_of_june_30 = 'ACTIVE' AND pay_basis = 'per Annum'
        AND base_salary IS NOT NULL AND base_salary <> 'null')
WHERE Year IS NOT NULL
GROUP BY Year, Borough
"""

CHICAGO_HOURLY_RATES_SQL = f"""
SELECT Department, count(*) AS employees, count(rate) AS rated, avg(rate) AS avg_rate,
       min(rate) AS min_rate, max(rate) AS max_rate, avg(hours) AS avg_typical_hours,
       avg(rate * hours * 52) AS avg_annualized_pay
FROM (SELECT nullif(trim(department, {ASCII_TRIM_SQL}), '') AS Department,
             CASE WHEN regexp_full_match(hourly_rate, {_PLAIN}) THEN TRY_CAST(hourly_rate AS DOUBLE) END AS rate,
             CASE WHEN regexp_full_match(typical_hours, {_PLAIN}) THEN TRY_CAST(typical_hours AS DOUBLE) END AS hours
      FROM chicago_payroll WHERE salary_or_hourly = 'Hourly')
GROUP BY Department
"""

POSTING_SALARY_REVISIONS_SQL = f"""
WITH versions AS (
  SELECT DISTINCT job_id, posting_type, agency, posting_updated, landed_at,
         (CASE WHEN regexp_full_match(salary_range_from, {_PLAIN}) THEN TRY_CAST(salary_range_from AS DOUBLE) END
          + CASE WHEN regexp_full_match(salary_range_to, {_PLAIN}) THEN TRY_CAST(salary_range_to AS DOUBLE) END) / 2.0 AS midpoint
  FROM nyc_postings
), ordered AS (
  SELECT *, lag(posting_updated) OVER w AS previous_updated, lag(midpoint) OVER w AS previous_midpoint,
         CAST(row_number() OVER w AS INTEGER) AS version
  FROM versions
  WINDOW w AS (PARTITION BY job_id, posting_type
               ORDER BY try_strptime(posting_updated, '%Y-%m-%dT%H:%M:%S.%g') ASC NULLS FIRST, landed_at, midpoint NULLS FIRST)
)
SELECT job_id, posting_type, agency, version, previous_updated, posting_updated, previous_midpoint, midpoint,
       midpoint - previous_midpoint AS change
FROM ordered WHERE version > 1 AND midpoint IS DISTINCT FROM previous_midpoint
"""

SALARY_BY_TENURE_SQL = f"""
SELECT Year, tenure_band, count(Salary) AS headcount, avg(Salary) AS avg_salary
FROM (
  SELECT Year,
         CASE WHEN completed >= 0 THEN CAST(floor(completed / 5) * 5 AS INTEGER) END AS tenure_band,
         Salary
  FROM (
    SELECT {_year_sql()} AS Year,
           {_year_sql()} - year(s) - CASE WHEN month(s) > 6 THEN 1 ELSE 0 END AS completed,
           TRY_CAST(regexp_extract(base_salary, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS INTEGER) AS Salary
    FROM (SELECT *, CASE WHEN agency_start_date <> '01/01/1900'
                         THEN CAST(try_strptime(agency_start_date, '%m/%d/%Y') AS DATE) END AS s
          FROM nyc_payroll
          WHERE leave_status_as_of_june_30 = 'ACTIVE' AND pay_basis = 'per Annum'
            AND base_salary IS NOT NULL AND base_salary <> 'null')
  )
  WHERE Year IS NOT NULL
)
GROUP BY Year, tenure_band
"""
