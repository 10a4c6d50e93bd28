"""Cleaning raw extracts into (Department, Title, Salary) rows.

Each cleaner filters on raw text first (so Catalyst pushes the equalities into the Parquet
scan), then trims names and reads the salary once. A malformed salary keeps its row with a null
Salary; rows are never deduplicated, since equal rows are different employees. Every cleaner
is a single scan-filter-project stage with no shuffle.

The module also holds the extract-quality queries: rows set aside because their salary does not
read, null/blank/distinct counts per raw column, and how late each fiscal year's rows landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.functions.amounts import range_midpoint, whole_amount, whole_amount_problem
from civicpay.functions.dates import four_digit_year, leading_us_date, year_of
from civicpay.functions.fingerprint import row_fingerprint
from civicpay.functions.text import clean_text
from civicpay.sources import tables
from civicpay.sources.catalog import DELIVERY

NYC_YEAR = "2019"
# Files of late corrections to past years; their rows add to those of the yearly extracts.
CORRECTION_FILES = "payroll_corrections"
YEARLY_EXTRACTS = "yearly_extracts"


def chicago_keep() -> Column:
    """Full-time salaried Chicago rows with a salary text."""
    return (
        (F.col("full_or_part_time") == F.lit("F"))
        & (F.col("salary_or_hourly") == F.lit("Salary"))
        & F.col("annual_salary").isNotNull()
        & (F.col("annual_salary") != F.lit("null"))
    )


def nyc_keep() -> Column:
    """Active, annually paid NYC payroll rows with a salary text."""
    return (
        (F.col("leave_status_as_of_june_30") == F.lit("ACTIVE"))
        & (F.col("pay_basis") == F.lit("per Annum"))
        & F.col("base_salary").isNotNull()
        & (F.col("base_salary") != F.lit("null"))
    )


def postings_keep() -> Column:
    """Full-time postings with an annual salary range."""
    return (F.col("full_time_part_time_indicator") == F.lit("F")) & (F.col("salary_frequency") == F.lit("Annual"))


def chicago_exprs() -> tuple[Column, Column, Column]:
    """Department, Title and Salary of a raw Chicago row (unnamed expressions)."""
    return clean_text("department"), clean_text("job_titles"), whole_amount("annual_salary")


def nyc_exprs() -> tuple[Column, Column, Column]:
    """Department, Title and Salary of a raw NYC payroll row (unnamed expressions)."""
    return clean_text("agency_name"), clean_text("title_description"), whole_amount("base_salary")


def postings_exprs() -> tuple[Column, Column, Column, Column]:
    """Year, Department, Title and midpoint Salary of a raw posting row (unnamed expressions)."""
    return (
        year_of(leading_us_date("posting_date")),
        clean_text("agency"),
        clean_text("business_title"),
        range_midpoint("salary_range_from", "salary_range_to"),
    )


def is_correction() -> Column:
    """Whether a raw NYC payroll row came with a correction file."""
    return F.coalesce(F.col("source_file").startswith(CORRECTION_FILES), F.lit(False))


def delivery_of(raw: DataFrame) -> Column:
    """What each raw NYC payroll row was delivered with: its correction file, or the yearly extracts."""
    if "source_file" not in raw.columns:
        return F.lit(YEARLY_EXTRACTS).alias(DELIVERY)
    return F.when(is_correction(), F.col("source_file")).otherwise(F.lit(YEARLY_EXTRACTS)).alias(DELIVERY)


def chicago_columns() -> list[Column]:
    return [e.alias(n) for e, n in zip(chicago_exprs(), ("Department", "Title", "Salary"))]


def nyc_columns(with_year: bool = True) -> list[Column]:
    cols = [e.alias(n) for e, n in zip(nyc_exprs(), ("Department", "Title", "Salary"))]
    return ([clean_text("fiscal_year").alias("Year")] if with_year else []) + cols


def postings_columns() -> list[Column]:
    return [e.alias(n) for e, n in zip(postings_exprs(), ("Year", "Department", "Title", "Salary"))]


def clean_chicago_rows(raw: DataFrame) -> DataFrame:
    """Full-time salaried Chicago rows: Department, Title, int Salary."""
    return raw.filter(chicago_keep()).select(*chicago_columns())


def clean_nyc_history_rows(raw: DataFrame) -> DataFrame:
    """All fiscal years of active annual NYC rows: Year text, Department, Title, int Salary."""
    return raw.filter(nyc_keep()).select(*nyc_columns(with_year=True))


def clean_nyc_year_rows(raw: DataFrame, year: str = NYC_YEAR) -> DataFrame:
    """One fiscal year (raw text compared exactly) of the NYC history, without Year."""
    return raw.filter((F.col("fiscal_year") == F.lit(year)) & nyc_keep()).select(*nyc_columns(with_year=False))


def clean_postings_rows(raw: DataFrame) -> DataFrame:
    """Full-time annual postings: posting Year text, Department, Title, double midpoint Salary."""
    return raw.filter(postings_keep()).select(*postings_columns())


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """NYC rows that pass the cleaning filters but whose salary text has no whole amount."""
    return (
        raw.filter(nyc_keep())
        .withColumn("reason", whole_amount_problem("base_salary"))
        .filter(F.col("reason").isNotNull())
        .select("fiscal_year", "agency_name", "title_description", "base_salary", "source_file", "reason")
    )


LONG_TEXT = 64


def column_quality(raw: DataFrame, table_name: str) -> DataFrame:
    """Per string column: rows, nulls, blanks and exact distinct non-null values, in one scan.

    The table is unpivoted to (column, value) and counted per distinct value first; the partial
    aggregate collapses frequent values on the map side, so a value held by a third of the rows
    costs one row per task. The second aggregate then works on distinct values only. Values over
    LONG_TEXT characters are told apart by their SHA-256 digest, so free text is not shuffled.
    A table without rows has zeros for every column.
    """
    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    long = raw.select(*text_cols).unpivot([], text_cols, "column_name", "value")
    blank = F.col("value").isNotNull() & (clean_text("value").isNull())
    digest = F.concat(F.lit("sha256:"), F.sha2("value", 256))  # longer than any value kept as it is
    short = F.when(F.length("value") > LONG_TEXT, digest).otherwise(F.col("value"))
    keys = long.select("column_name", short.alias("value"), blank.alias("blank"))
    per_value = keys.groupBy("column_name", "value", "blank").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(F.lit(0))).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    columns = raw.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, text_cols))).alias("column_name"))
    measures = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")]
    return columns.join(counts, "column_name", "left").select(F.lit(table_name).alias("table_name"), "column_name", *measures)


def repeat_impact(raw: DataFrame) -> DataFrame:
    """Exact repeats among the rows that the NYC history keeps, and their salaries, per fiscal year.

    Rows are repeats if all raw columns are equal, so employees who share department, title and salary
    are not. Of equal rows all but one are extra. Rows meet by a digest of 16 bytes, and those of one map
    task are counted before the shuffle.
    """
    kept = raw.filter(nyc_keep())
    year, salary = four_digit_year(clean_text("fiscal_year")), whole_amount("base_salary").cast("bigint")
    rows = kept.select(year.alias("Year"), salary.alias("salary"), row_fingerprint(kept).alias("row"))
    distinct = rows.groupBy("Year", "salary", "row").agg(F.count(F.lit(1)).alias("n"))
    total = lambda times: F.coalesce(F.sum(F.col("salary") * times), F.lit(0).cast("bigint"))
    years = distinct.groupBy("Year").agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("extra_rows"),
        total(F.col("n")).alias("total_salary"),
        total(F.col("n") - 1).alias("extra_salary"),
    )
    return years.withColumn("extra_share", F.try_divide(F.col("extra_salary").cast("double"), F.col("total_salary").cast("double")))


def landing_lag(raw: DataFrame) -> DataFrame:
    """How late each fiscal year's rows landed, counted from the day after the year closed.

    The lag is measured in epoch seconds, so it does not depend on the session time zone; a row
    landing a year or more after its fiscal year closed (June 30) is late.
    """
    year = four_digit_year(clean_text("fiscal_year"))
    closed = F.unix_date(F.make_date(year, F.lit(7), F.lit(1))).cast("bigint") * F.lit(86400)
    lag_days = F.floor((F.unix_seconds("landed_at") - closed) / F.lit(86400))
    rows = raw.select(year.alias("Year"), lag_days.alias("lag_days")).filter(F.col("Year").isNotNull())
    return rows.groupBy("Year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") >= F.lit(365)).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
    )


# Queries over a data directory -------------------------------------------------------------


def clean_chicago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chicago payroll cleaned into full-time salaried rows."""
    return clean_chicago_rows(tables.chicago_payroll(spark, data_dir))


def clean_nyc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC payroll of every fiscal year cleaned into active annual rows with Year."""
    return clean_nyc_history_rows(tables.nyc_payroll(spark, data_dir))


def clean_nyc_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC payroll of fiscal year 2019 cleaned, without Year."""
    return clean_nyc_year_rows(tables.nyc_payroll(spark, data_dir), NYC_YEAR)


def clean_nyc_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC job postings cleaned into full-time annual rows with the range midpoint."""
    return clean_postings_rows(tables.nyc_postings(spark, data_dir))


def landing_lag_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per NYC fiscal year, how many landed a year or more after it closed, and the longest lag."""
    return landing_lag(tables.nyc_payroll(spark, data_dir))


def repeated_payroll_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many NYC payroll rows are exact repeats, and what they add to each fiscal year's budget."""
    return repeat_impact(tables.nyc_payroll(spark, data_dir))


def raw_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, blank and distinct counts of every text column of the three raw extracts."""
    frames = [column_quality(tables.read_source(spark, data_dir, name), name) for name in tables.RAW_EXTRACTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Expected answers as DuckDB SQL ---------------------------------------------------------
# The views are named after the raw tables. Text trimming removes ASCII white space only.

ASCII_TRIM_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

CLEANED_SOURCES_SQL = f"""
WITH chicago AS (
  SELECT nullif(trim(department, {ASCII_TRIM_SQL}), '') AS Department,
         nullif(trim(job_titles, {ASCII_TRIM_SQL}), '') AS Title,
         TRY_CAST(regexp_extract(annual_salary, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS INTEGER) AS Salary
  FROM chicago_payroll
  WHERE full_or_part_time = 'F' AND salary_or_hourly = 'Salary'
    AND annual_salary IS NOT NULL AND annual_salary <> 'null'
),
nyc_history AS (
  SELECT nullif(trim(fiscal_year, {ASCII_TRIM_SQL}), '') AS Year,
         nullif(trim(agency_name, {ASCII_TRIM_SQL}), '') AS Department,
         nullif(trim(title_description, {ASCII_TRIM_SQL}), '') AS Title,
         TRY_CAST(regexp_extract(base_salary, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS INTEGER) AS Salary,
         fiscal_year AS raw_year
  FROM nyc_payroll
  WHERE leave_status_as_of_june_30 = 'ACTIVE' AND pay_basis = 'per Annum'
    AND base_salary IS NOT NULL AND base_salary <> 'null'
),
nyc AS (
  SELECT Department, Title, Salary FROM nyc_history WHERE raw_year = '2019'
),
posting_parts AS (
  SELECT *,
         TRY_CAST(regexp_extract(posting_date, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}})([^0-9]|$)', 1) AS INTEGER) AS pm,
         TRY_CAST(regexp_extract(posting_date, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}})([^0-9]|$)', 2) AS INTEGER) AS pd,
         regexp_extract(posting_date, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}})([^0-9]|$)', 3) AS py_text
  FROM nyc_postings
  WHERE full_time_part_time_indicator = 'F' AND salary_frequency = 'Annual'
),
posting_years AS (
  SELECT *, CASE WHEN length(py_text) = 2 THEN 2000 + CAST(py_text AS INTEGER)
                 WHEN length(py_text) = 4 THEN CAST(py_text AS INTEGER) END AS py
  FROM posting_parts
),
nyc_jobs AS (
  SELECT CASE WHEN py >= 1 AND pm BETWEEN 1 AND 12 AND pd >= 1
                   AND pd <= day(last_day(make_date(py, pm, 1))) THEN CAST(py AS VARCHAR) END AS Year,
         nullif(trim(agency, {ASCII_TRIM_SQL}), '') AS Department,
         nullif(trim(business_title, {ASCII_TRIM_SQL}), '') AS Title,
         (CASE WHEN regexp_full_match(salary_range_from, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(salary_range_from AS DOUBLE) END
          + CASE WHEN regexp_full_match(salary_range_to, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(salary_range_to AS DOUBLE) END) / 2.0 AS Salary
  FROM posting_years
)
"""

CLEAN_CHICAGO_SQL = CLEANED_SOURCES_SQL + "SELECT Department, Title, Salary FROM chicago"
CLEAN_NYC_HISTORY_SQL = CLEANED_SOURCES_SQL + "SELECT Year, Department, Title, Salary FROM nyc_history"
CLEAN_NYC_2019_SQL = CLEANED_SOURCES_SQL + "SELECT Department, Title, Salary FROM nyc"
CLEAN_NYC_POSTINGS_SQL = CLEANED_SOURCES_SQL + "SELECT Year, Department, Title, Salary FROM nyc_jobs"

QUARANTINE_BAD_PAYROLL_ROWS_SQL = """
SELECT fiscal_year, agency_name, title_description, base_salary, source_file,
       CASE WHEN NOT regexp_full_match(base_salary, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'malformed'
            ELSE 'overflow' END AS reason
FROM nyc_payroll
WHERE leave_status_as_of_june_30 = 'ACTIVE' AND pay_basis = 'per Annum'
  AND base_salary IS NOT NULL AND base_salary <> 'null'
  AND TRY_CAST(regexp_extract(base_salary, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS INTEGER) IS NULL
"""


def _column_quality_sql(table: str, columns: tuple[str, ...]) -> str:
    cols = ", ".join(columns)
    return f"""
SELECT '{table}' AS table_name, column_name, sum(n) AS rows,
       sum(CASE WHEN value IS NULL THEN n ELSE 0 END) AS nulls,
       sum(CASE WHEN value IS NOT NULL AND trim(value, {ASCII_TRIM_SQL}) = '' THEN n ELSE 0 END) AS blanks,
       count(value) AS distinct_values
FROM (SELECT column_name, value, count(*) AS n
      FROM (SELECT {cols} FROM {table}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({cols}))
      GROUP BY ALL)
GROUP BY column_name
"""


# Text columns of each raw extract, in schema order.
NYC_PAYROLL_TEXT_COLUMNS = (
    "fiscal_year", "payroll_number", "agency_name", "last_name", "first_name", "mid_init",
    "agency_start_date", "work_location_borough", "title_description", "leave_status_as_of_june_30",
    "base_salary", "pay_basis", "regular_hours", "regular_gross_paid", "ot_hours", "total_ot_paid",
    "total_other_pay", "source_file",
)
CHICAGO_PAYROLL_TEXT_COLUMNS = (
    "name", "job_titles", "department", "full_or_part_time", "salary_or_hourly", "typical_hours",
    "annual_salary", "hourly_rate",
)
NYC_POSTINGS_TEXT_COLUMNS = (
    "agency", "posting_type", "number_of_positions", "business_title", "civil_service_title",
    "title_code_no", "level", "job_category", "full_time_part_time_indicator", "career_level",
    "salary_range_from", "salary_range_to", "salary_frequency", "work_location", "job_description",
    "minimum_qual_requirements", "posting_date", "post_until", "posting_updated", "process_date",
)

RAW_COLUMN_QUALITY_SQL = " UNION ALL ".join(
    [
        _column_quality_sql("nyc_payroll", NYC_PAYROLL_TEXT_COLUMNS),
        _column_quality_sql("chicago_payroll", CHICAGO_PAYROLL_TEXT_COLUMNS),
        _column_quality_sql("nyc_postings", NYC_POSTINGS_TEXT_COLUMNS),
    ]
)

LANDING_LAG_BY_YEAR_SQL = f"""
SELECT Year, count(*) AS rows, count(*) FILTER (WHERE lag_days >= 365) AS late_rows, max(lag_days) AS max_lag_days
FROM (
  SELECT Year, CAST(floor((epoch(landed_at) - epoch(make_date(Year, 7, 1))) / 86400) AS BIGINT) AS lag_days
  FROM (
    SELECT CASE WHEN regexp_full_match(trim(fiscal_year, {ASCII_TRIM_SQL}), '[0-9]{{4}}')
                THEN CAST(trim(fiscal_year, {ASCII_TRIM_SQL}) AS INTEGER) END AS Year,
           landed_at
    FROM nyc_payroll
  )
  WHERE Year IS NOT NULL
)
GROUP BY Year
"""

REPEATED_PAYROLL_IMPACT_SQL = f"""
WITH sets AS (
  SELECT *, count(*) AS n FROM nyc_payroll
  WHERE leave_status_as_of_june_30 = 'ACTIVE' AND pay_basis = 'per Annum' AND base_salary IS NOT NULL AND base_salary <> 'null'
  GROUP BY ALL
), paid AS (
  SELECT CASE WHEN regexp_full_match(trim(fiscal_year, {ASCII_TRIM_SQL}), '[0-9]{{4}}') THEN CAST(trim(fiscal_year, {ASCII_TRIM_SQL}) AS INTEGER) END AS Year,
         n, TRY_CAST(regexp_extract(base_salary, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS INTEGER) AS salary
  FROM sets
)
SELECT Year, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS extra_rows,
       CAST(coalesce(sum(salary * n), 0) AS BIGINT) AS total_salary, CAST(coalesce(sum(salary * (n - 1)), 0) AS BIGINT) AS extra_salary,
       sum(salary * (n - 1)) / nullif(sum(salary * n), 0) AS extra_share
FROM paid GROUP BY Year
"""
