"""Yearly trends of NYC pay: per-agency change, budget shares, postings against payroll, forecast.

All inputs are per-(agency, year) aggregates first; windows then run over those small
aggregates (one partition per agency or year), never over payroll rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpay.functions.dates import four_digit_year
from civicpay.plans import cleaning
from civicpay.plans.cleaning import CLEANED_SOURCES_SQL
from civicpay.plans.dashboard import BUDGET_BY_YEAR_SQL, budget_by_year
from civicpay.plans.postings import NEWEST_POSTINGS_SQL

POSTED_VS_PAID_YEAR = "2019"


def with_int_year(history: DataFrame) -> DataFrame:
    """History rows with Year as int, rows whose Year is not four digits dropped."""
    return history.withColumn("Year", four_digit_year("Year")).filter(F.col("Year").isNotNull())


def yearly_trend(history: DataFrame, key: str) -> DataFrame:
    """Mean salary per (key, year) and the relative change from the same key's previous year.

    The previous year is found with a range frame of exactly one year over the per-(key, year)
    aggregate, so a gap year gives no previous value.
    """
    per_year = with_int_year(history).groupBy(key, "Year").agg(F.avg("Salary").alias("avg_salary"))
    previous_year = Window.partitionBy(key).orderBy("Year").rangeBetween(-1, -1)
    prev = F.max("avg_salary").over(previous_year)
    out = per_year.withColumn("prev_avg", prev)
    change = F.try_divide(F.col("avg_salary") - F.col("prev_avg"), F.nullif(F.col("prev_avg"), F.lit(0.0)))
    return out.withColumn("change", change).select(key, "Year", "avg_salary", "prev_avg", "change")


def agency_trend(history: DataFrame) -> DataFrame:
    """Mean salary per (agency, year) and the relative change from the agency's previous year."""
    return yearly_trend(history, "Department")


def budget_share(history: DataFrame) -> DataFrame:
    """Each agency's total salary per year and its share of that year's total."""
    totals = (
        with_int_year(history)
        .groupBy("Year", "Department")
        .agg(F.sum(F.col("Salary").cast("bigint")).alias("total_salary"), F.count("Salary").alias("n"))
        .filter(F.col("n") > 0)
        .drop("n")
    )
    year_total = F.sum("total_salary").over(Window.partitionBy("Year"))
    share = F.try_divide(F.col("total_salary").cast("double"), F.nullif(year_total, F.lit(0)).cast("double"))
    return totals.withColumn("share", share)


def posted_against_paid(paid: DataFrame, posted: DataFrame) -> DataFrame:
    """Per agency with salaries on both sides: mean paid, mean posted, counts and their ratio.

    Both sides are stacked and aggregated once by agency; no join.
    """
    stacked = paid.select(
        "Department", F.col("Salary").cast("double").alias("paid"), F.lit(None).cast("double").alias("posted")
    ).unionByName(
        posted.select("Department", F.lit(None).cast("double").alias("paid"), F.col("Salary").alias("posted"))
    )
    stats = (
        stacked.filter(F.col("Department").isNotNull())
        .groupBy("Department")
        .agg(
            F.avg("paid").alias("paid_avg"),
            F.avg("posted").alias("posted_avg"),
            F.count("paid").alias("employees"),
            F.count("posted").alias("postings"),
        )
        .filter((F.col("employees") > 0) & (F.col("postings") > 0))
    )
    return stats.withColumn(
        "ratio", F.try_divide(F.col("posted_avg"), F.nullif(F.col("paid_avg"), F.lit(0.0)))
    )


def linear_forecast(yearly: DataFrame, value: str = "total_salary") -> DataFrame:
    """Least-squares line through (Year, value) and its value one year past the last year."""
    rows = yearly.filter(F.col("Year").isNotNull() & F.col(value).isNotNull())
    y = F.col(value).cast("double")
    x = F.col("Year").cast("double")
    fit = rows.agg(
        F.max("Year").alias("last_year"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.count(F.lit(1)).alias("n"),
    )
    next_year = (F.col("last_year") + F.lit(1)).cast("int")
    ok = F.col("n") >= F.lit(2)
    return fit.select(
        next_year.alias("Year"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept") + F.col("slope") * next_year.cast("double")).alias("forecast"),
    )


# Queries over a data directory -------------------------------------------------------------


def salary_trend_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per NYC agency and fiscal year with the change from the previous year."""
    return agency_trend(cleaning.clean_nyc_history(spark, data_dir))


def title_pay_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per NYC title and fiscal year with the change from the previous year."""
    return yearly_trend(cleaning.clean_nyc_history(spark, data_dir), "Title")


def budget_share_by_agency_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each NYC agency's yearly total base salary and its share of the year's total."""
    return budget_share(cleaning.clean_nyc_history(spark, data_dir))


def posting_vs_payroll_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean posted midpoint of 2019 postings against mean paid salary of fiscal 2019, per agency."""
    posted = cleaning.clean_nyc_postings(spark, data_dir).filter(F.col("Year") == F.lit(POSTED_VS_PAID_YEAR))
    return posted_against_paid(cleaning.clean_nyc_2019(spark, data_dir), posted)


def forecast_budget_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next fiscal year's NYC salary budget from the straight-line trend of yearly totals."""
    return linear_forecast(budget_by_year(spark, data_dir))


# Expected answers as DuckDB SQL ---------------------------------------------------------

HISTORY_INT_YEAR_SQL = (
    CLEANED_SOURCES_SQL
    + """, hist AS (
  SELECT CAST(Year AS INTEGER) AS Year, Department, Salary FROM nyc_history
  WHERE regexp_full_match(Year, '[0-9]{4}')
)
"""
)
SALARY_TREND_BY_AGENCY_SQL = (
    HISTORY_INT_YEAR_SQL
    + """, per_year AS (SELECT Department, Year, avg(Salary) AS avg_salary FROM hist GROUP BY ALL)
SELECT a.Department, a.Year, a.avg_salary, p.avg_salary AS prev_avg,
       CASE WHEN p.avg_salary <> 0 THEN (a.avg_salary - p.avg_salary) / p.avg_salary END AS change
FROM per_year a LEFT JOIN per_year p
  ON a.Department IS NOT DISTINCT FROM p.Department AND p.Year = a.Year - 1"""
)
HISTORY_TITLE_YEAR_SQL = (
    CLEANED_SOURCES_SQL
    + """, hist_titles AS (
  SELECT CAST(Year AS INTEGER) AS Year, Title, Salary FROM nyc_history
  WHERE regexp_full_match(Year, '[0-9]{4}')
)
"""
)
TITLE_PAY_GROWTH_SQL = (
    HISTORY_TITLE_YEAR_SQL
    + """, per_year AS (SELECT Title, Year, avg(Salary) AS avg_salary FROM hist_titles GROUP BY ALL)
SELECT a.Title, a.Year, a.avg_salary, p.avg_salary AS prev_avg,
       CASE WHEN p.avg_salary <> 0 THEN (a.avg_salary - p.avg_salary) / p.avg_salary END AS change
FROM per_year a LEFT JOIN per_year p
  ON a.Title IS NOT DISTINCT FROM p.Title AND p.Year = a.Year - 1"""
)
BUDGET_SHARE_BY_AGENCY_YEAR_SQL = (
    HISTORY_INT_YEAR_SQL
    + """, totals AS (
  SELECT Year, Department, CAST(sum(Salary) AS BIGINT) AS total_salary FROM hist
  GROUP BY ALL HAVING count(Salary) > 0
)
SELECT Year, Department, total_salary,
       CASE WHEN sum(total_salary) OVER (PARTITION BY Year) <> 0
            THEN total_salary / sum(total_salary) OVER (PARTITION BY Year) END AS share
FROM totals"""
)
POSTING_VS_PAYROLL_BY_AGENCY_SQL = (
    CLEANED_SOURCES_SQL
    + """, paid AS (SELECT Department, avg(Salary) AS paid_avg, count(Salary) AS employees FROM nyc
               WHERE Department IS NOT NULL GROUP BY ALL HAVING count(Salary) > 0),
posted AS (SELECT Department, avg(Salary) AS posted_avg, count(Salary) AS postings FROM nyc_jobs
           WHERE Year = '2019' AND Department IS NOT NULL GROUP BY ALL HAVING count(Salary) > 0)
SELECT p.Department, p.paid_avg, q.posted_avg, p.employees, q.postings,
       CASE WHEN p.paid_avg <> 0 THEN q.posted_avg / p.paid_avg END AS ratio
FROM paid p JOIN posted q ON p.Department = q.Department"""
)
FORECAST_BUDGET_NEXT_YEAR_SQL = (
    "WITH budget AS ("
    + BUDGET_BY_YEAR_SQL
    + """), fit AS (
  SELECT max(Year) AS last_year, regr_slope(total_salary, Year) AS slope,
         regr_intercept(total_salary, Year) AS intercept, count(*) AS n
  FROM budget WHERE Year IS NOT NULL AND total_salary IS NOT NULL
)
SELECT CAST(last_year + 1 AS INTEGER) AS Year,
       CASE WHEN n >= 2 THEN slope END AS slope,
       CASE WHEN n >= 2 THEN intercept + slope * (last_year + 1) END AS forecast
FROM fit"""
)
OPEN_POSITIONS_BY_YEAR_SQL = (
    NEWEST_POSTINGS_SQL
    + """, ext AS (
  SELECT *, regexp_extract(posting_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})([^0-9]|$)', 1) AS m,
         regexp_extract(posting_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})([^0-9]|$)', 2) AS d,
         regexp_extract(posting_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})([^0-9]|$)', 3) AS y
  FROM latest WHERE posting_type = 'External'
), dated AS (
  SELECT *, CASE WHEN length(y) = 2 THEN 2000 + CAST(y AS INTEGER)
                 WHEN length(y) = 4 THEN CAST(y AS INTEGER) END AS yy FROM ext
)
SELECT CASE WHEN yy >= 1 AND CAST(m AS INTEGER) BETWEEN 1 AND 12 AND CAST(d AS INTEGER) >= 1
                 AND CAST(d AS INTEGER) <= day(last_day(make_date(yy, CAST(m AS INTEGER), 1)))
            THEN CAST(yy AS VARCHAR) END AS Year,
       agency, count(DISTINCT job_id) AS postings,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(number_of_positions, '[0-9]+')
                              THEN TRY_CAST(number_of_positions AS BIGINT) END), 0) AS BIGINT) AS positions
FROM dated GROUP BY 1, 2"""
)
