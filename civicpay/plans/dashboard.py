"""The seventeen dashboard worksheets, each as the DataFrame behind its chart.

Worksheets over `combined` group by city and standard department; those over the NYC history
group by fiscal year. All are partial + final hash aggregates over narrow columns; grouping keys
are few (cities, standard names, years), so the final aggregate is tiny whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.functions.dates import four_digit_year
from civicpay.operators.ranking import extreme_groups
from civicpay.plans import cleaning
from civicpay.plans.cleaning import CLEANED_SOURCES_SQL
from civicpay.plans.harmonize import CHICAGO, COMBINED_SQL, NYC, combined_rows

POLICE_AND_FIRE = ("FIRE", "POLICE")
POSTED_YEARS = (2016, 2020)


# Over combined --------------------------------------------------------------------------------


def by_city(combined: DataFrame, measure, name: str) -> DataFrame:
    return combined.groupBy("City").agg(measure("Salary").alias(name))


def by_department(combined: DataFrame, measure, name: str) -> DataFrame:
    return combined.groupBy("DepartmentName", "City").agg(measure("Salary").alias(name))


def headcount_of_city(combined: DataFrame, city: str) -> DataFrame:
    """Non-null salaries per standard department of one city (0 for all-null departments)."""
    return (
        combined.filter(F.col("City") == F.lit(city))
        .groupBy("DepartmentName")
        .agg(F.count("Salary").alias("headcount"))
    )


def paid_extreme(combined: DataFrame, city: str, highest: bool) -> DataFrame:
    """(DepartmentName, Title) groups holding the city's highest or lowest salary, ties kept."""
    rows = combined.filter(F.col("City") == F.lit(city))
    return extreme_groups(rows, (), ("DepartmentName", "Title"), "Salary", highest).select(
        "DepartmentName", "Title", "Salary"
    )


# Over the NYC history and postings ------------------------------------------------------------


def by_fiscal_year(history: DataFrame) -> DataFrame:
    return history.withColumn("Year", four_digit_year("Year"))


def posted_by_year(jobs: DataFrame, first: int = POSTED_YEARS[0], last: int = POSTED_YEARS[1]) -> DataFrame:
    year = F.col("Year").cast("int")
    return (
        jobs.withColumn("Year", year)
        .filter(F.col("Year").between(F.lit(first), F.lit(last)))
        .groupBy("Year")
        .agg(F.avg("Salary").alias("avg_salary"))
    )


# Queries over a data directory -------------------------------------------------------------


def avg_salary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean harmonized salary per city."""
    return by_city(combined_rows(spark, data_dir), F.avg, "avg_salary")


def max_salary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest harmonized salary per city."""
    return by_city(combined_rows(spark, data_dir), F.max, "max_salary")


def min_salary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest harmonized salary per city."""
    return by_city(combined_rows(spark, data_dir), F.min, "min_salary")


def avg_salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per standard department and city: the flagship comparison."""
    return by_department(combined_rows(spark, data_dir), F.avg, "avg_salary")


def max_salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest salary per standard department and city."""
    return by_department(combined_rows(spark, data_dir), F.max, "max_salary")


def min_salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest salary per standard department and city."""
    return by_department(combined_rows(spark, data_dir), F.min, "min_salary")


def avg_salary_police_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary of the police and fire departments in each city."""
    rows = combined_rows(spark, data_dir).filter(F.col("DepartmentName").isin(*POLICE_AND_FIRE))
    return by_department(rows, F.avg, "avg_salary")


def headcount_chicago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chicago employees with a salary per standard department."""
    return headcount_of_city(combined_rows(spark, data_dir), CHICAGO)


def headcount_nyc(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC employees with a salary per standard department."""
    return headcount_of_city(combined_rows(spark, data_dir), NYC)


def highest_paid_chicago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chicago department and title groups holding the city's highest salary."""
    return paid_extreme(combined_rows(spark, data_dir), CHICAGO, highest=True)


def highest_paid_nyc(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC department and title groups holding the city's highest salary."""
    return paid_extreme(combined_rows(spark, data_dir), NYC, highest=True)


def lowest_paid_chicago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chicago department and title groups holding the city's lowest salary."""
    return paid_extreme(combined_rows(spark, data_dir), CHICAGO, highest=False)


def lowest_paid_nyc(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC department and title groups holding the city's lowest salary."""
    return paid_extreme(combined_rows(spark, data_dir), NYC, highest=False)


def avg_salary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NYC payroll salary per fiscal year, all agencies."""
    history = by_fiscal_year(cleaning.clean_nyc_history(spark, data_dir))
    return history.groupBy("Year").agg(F.avg("Salary").alias("avg_salary"))


def budget_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total NYC base salaries per fiscal year as a 64-bit integer, all agencies."""
    history = by_fiscal_year(cleaning.clean_nyc_history(spark, data_dir))
    return history.groupBy("Year").agg(F.sum(F.col("Salary").cast("bigint")).alias("total_salary"))


def headcount_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC payroll rows with a salary per fiscal year."""
    history = by_fiscal_year(cleaning.clean_nyc_history(spark, data_dir))
    return history.groupBy("Year").agg(F.count("Salary").alias("headcount"))


def avg_posted_salary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean posted salary midpoint per posting year, 2016 to 2020."""
    return posted_by_year(cleaning.clean_nyc_postings(spark, data_dir))


# Expected answers as DuckDB SQL ---------------------------------------------------------

AVG_SALARY_BY_CITY_SQL = COMBINED_SQL + "SELECT City, avg(Salary) AS avg_salary FROM combined GROUP BY City"
MAX_SALARY_BY_CITY_SQL = COMBINED_SQL + "SELECT City, max(Salary) AS max_salary FROM combined GROUP BY City"
MIN_SALARY_BY_CITY_SQL = COMBINED_SQL + "SELECT City, min(Salary) AS min_salary FROM combined GROUP BY City"
AVG_SALARY_BY_DEPARTMENT_SQL = (
    COMBINED_SQL + "SELECT DepartmentName, City, avg(Salary) AS avg_salary FROM combined GROUP BY ALL"
)
MAX_SALARY_BY_DEPARTMENT_SQL = (
    COMBINED_SQL + "SELECT DepartmentName, City, max(Salary) AS max_salary FROM combined GROUP BY ALL"
)
MIN_SALARY_BY_DEPARTMENT_SQL = (
    COMBINED_SQL + "SELECT DepartmentName, City, min(Salary) AS min_salary FROM combined GROUP BY ALL"
)
AVG_SALARY_POLICE_FIRE_SQL = (
    COMBINED_SQL
    + "SELECT DepartmentName, City, avg(Salary) AS avg_salary FROM combined "
    + "WHERE DepartmentName IN ('FIRE', 'POLICE') GROUP BY ALL"
)
HEADCOUNT_CHICAGO_SQL = (
    COMBINED_SQL
    + "SELECT DepartmentName, count(Salary) AS headcount FROM combined WHERE City = 'Chicago' GROUP BY ALL"
)
HEADCOUNT_NYC_SQL = (
    COMBINED_SQL + "SELECT DepartmentName, count(Salary) AS headcount FROM combined WHERE City = 'NYC' GROUP BY ALL"
)


def _extreme_sql(city: str, agg: str) -> str:
    return (
        COMBINED_SQL
        + f"""SELECT DepartmentName, Title, {agg}(Salary) AS Salary FROM combined
WHERE City = '{city}' AND Salary IS NOT NULL GROUP BY DepartmentName, Title
HAVING {agg}(Salary) = (SELECT {agg}(Salary) FROM combined WHERE City = '{city}')"""
    )


HIGHEST_PAID_CHICAGO_SQL = _extreme_sql("Chicago", "max")
HIGHEST_PAID_NYC_SQL = _extreme_sql("NYC", "max")
LOWEST_PAID_CHICAGO_SQL = _extreme_sql("Chicago", "min")
LOWEST_PAID_NYC_SQL = _extreme_sql("NYC", "min")

HISTORY_BY_YEAR_SQL = (
    CLEANED_SOURCES_SQL
    + """, history_years AS (
  SELECT CASE WHEN regexp_full_match(Year, '[0-9]{4}') THEN CAST(Year AS INTEGER) END AS Year, Salary
  FROM nyc_history
)
"""
)
AVG_SALARY_BY_YEAR_SQL = HISTORY_BY_YEAR_SQL + "SELECT Year, avg(Salary) AS avg_salary FROM history_years GROUP BY Year"
BUDGET_BY_YEAR_SQL = (
    HISTORY_BY_YEAR_SQL + "SELECT Year, CAST(sum(Salary) AS BIGINT) AS total_salary FROM history_years GROUP BY Year"
)
HEADCOUNT_BY_YEAR_SQL = HISTORY_BY_YEAR_SQL + "SELECT Year, count(Salary) AS headcount FROM history_years GROUP BY Year"
AVG_POSTED_SALARY_BY_YEAR_SQL = (
    CLEANED_SOURCES_SQL
    + """SELECT CAST(Year AS INTEGER) AS Year, avg(Salary) AS avg_salary FROM nyc_jobs
WHERE CAST(Year AS INTEGER) BETWEEN 2016 AND 2020 GROUP BY 1"""
)
