"""Profiling the extracts: rows kept by cleaning, and the shape of each cleaned dataset.

Each raw extract is scanned once. Its aggregate counts all rows, counts the rows the cleaner
keeps, and profiles the kept rows with conditional aggregates; the NYC payroll scan yields both
the 2019 dataset and the full history. Distinct counts treat a null value as one value, as a
`distinct` followed by `count` would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.functions.amounts import truncate_to_int
from civicpay.functions.report import format_line
from civicpay.plans import cleaning
from civicpay.plans.cleaning import CLEANED_SOURCES_SQL
from civicpay.sources import tables
from civicpay.sources.catalog import Publisher

RETENTION_ORDER = ("chicago", "nyc", "nyc_history", "nyc_jobs")
PROFILE_ORDER = ("chicago", "nyc", "nyc_jobs", "nyc_history")

DATASET_LABELS = {
    "chicago": "Chicago payroll, 2019",
    "nyc": "NYC payroll, fiscal year 2019",
    "nyc_jobs": "NYC job postings, all posting years",
    "nyc_history": "NYC payroll, all fiscal years",
}


def _profile_columns(keep: Column, department: Column, title: Column, salary: Column) -> list[Column]:
    s = F.when(keep, salary)
    return [
        F.count_if(keep).alias("clean_rows"),
        F.count_distinct(F.when(keep, F.struct(department))).alias("departments"),
        F.count_distinct(F.when(keep, F.struct(title))).alias("titles"),
        F.max(s).alias("max_salary"),
        F.min(s).alias("min_salary"),
        F.avg(s).alias("avg_salary"),
        F.stddev_pop(s).alias("std_salary"),
    ]


def _prefixed(cols: list[Column], prefix: str) -> list[Column]:
    names = ["clean_rows", "departments", "titles", "max_salary", "min_salary", "avg_salary", "std_salary"]
    return [c.alias(f"{prefix}{n}") for c, n in zip(cols, names)]


METRICS = ("raw_rows", "clean_rows", "departments", "titles", "max_salary", "min_salary", "avg_salary", "std_salary")


def _as_rows(wide: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """Turn one wide aggregate row into one row per dataset."""
    structs = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.col("raw_rows").alias("raw_rows"),
            *[F.col(f"{p}{m}").alias(m) for m in METRICS[1:]],
        )
        for dataset, p in prefixes.items()
    ]
    return wide.select(F.inline(F.array(*structs)))


def chicago_profile(raw: DataFrame) -> DataFrame:
    keep = cleaning.chicago_keep()
    d, t, s = cleaning.chicago_exprs()
    wide = raw.agg(F.count(F.lit(1)).alias("raw_rows"), *_prefixed(_profile_columns(keep, d, t, s), "c_"))
    return _as_rows(wide, {"chicago": "c_"})


def nyc_profile(raw: DataFrame) -> DataFrame:
    keep = cleaning.nyc_keep()
    in_year = keep & (F.col("fiscal_year") == F.lit(cleaning.NYC_YEAR))
    d, t, s = cleaning.nyc_exprs()
    wide = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *_prefixed(_profile_columns(in_year, d, t, s), "y_"),
        *_prefixed(_profile_columns(keep, d, t, s), "h_"),
    )
    return _as_rows(wide, {"nyc": "y_", "nyc_history": "h_"})


def postings_profile(raw: DataFrame) -> DataFrame:
    keep = cleaning.postings_keep()
    _, d, t, s = cleaning.postings_exprs()
    wide = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"), *_prefixed(_profile_columns(keep, d, t, truncate_to_int(s)), "j_")
    )
    return _as_rows(wide, {"nyc_jobs": "j_"})


def source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned dataset with raw and clean counts and its profile; one scan per input."""
    return (
        chicago_profile(tables.chicago_payroll(spark, data_dir))
        .unionByName(nyc_profile(tables.nyc_payroll(spark, data_dir)))
        .unionByName(postings_profile(tables.nyc_postings(spark, data_dir)))
    )


def report_lines(profiles: DataFrame) -> DataFrame:
    """The eleven report sentences as (line_no, value), built on the executors.

    Three lines of counts, then for each dataset a line of distinct counts and a line of
    salary statistics.
    """

    def pick(dataset: str, metric: str) -> Column:
        return F.max(F.when(F.col("dataset") == F.lit(dataset), F.col(metric)))

    needed = {(d, m) for d in RETENTION_ORDER for m in METRICS}
    wide = profiles.agg(*[pick(d, m).alias(f"{d}__{m}") for d, m in sorted(needed)])

    def v(d: str, m: str) -> Column:
        return F.col(f"{d}__{m}")

    lines = [
        format_line(
            "The Chicago payroll extract has %d rows; %d remain after cleaning.",
            v("chicago", "raw_rows"),
            v("chicago", "clean_rows"),
        ),
        format_line(
            "The NYC payroll extract has %d rows; %d remain for fiscal year 2019 and %d for all fiscal years after cleaning.",
            v("nyc", "raw_rows"),
            v("nyc", "clean_rows"),
            v("nyc_history", "clean_rows"),
        ),
        format_line(
            "The NYC job postings extract has %d rows; %d remain after cleaning.",
            v("nyc_jobs", "raw_rows"),
            v("nyc_jobs", "clean_rows"),
        ),
    ]
    for d in PROFILE_ORDER:
        label = DATASET_LABELS[d]
        lines.append(
            format_line(f"{label}: %d departments and %d job titles.", v(d, "departments"), v(d, "titles"))
        )
        lines.append(
            format_line(
                f"{label}: maximum salary %s, minimum salary %s, mean salary %.2f, population standard deviation %.2f.",
                v(d, "max_salary").cast("string"),
                v(d, "min_salary").cast("string"),
                v(d, "avg_salary"),
                v(d, "std_salary"),
            )
        )
    return wide.select(F.posexplode(F.array(*lines)).alias("line_no", "value")).withColumn(
        "line_no", F.col("line_no") + F.lit(1)
    )


# Queries over a data directory -------------------------------------------------------------


def retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning for the four cleaned datasets."""
    nyc_2019 = cleaning.nyc_keep() & (F.col("fiscal_year") == F.lit(cleaning.NYC_YEAR))
    kept = (
        (tables.chicago_payroll, {"chicago": cleaning.chicago_keep()}),
        (tables.nyc_payroll, {"nyc": nyc_2019, "nyc_history": cleaning.nyc_keep()}),
        (tables.nyc_postings, {"nyc_jobs": cleaning.postings_keep()}),
    )
    counts = []
    for read, datasets in kept:
        wide = read(spark, data_dir).agg(F.count(F.lit(1)).alias("raw_rows"), *(F.count_if(k).alias(d) for d, k in datasets.items()))
        rows = [F.struct(F.lit(d).alias("dataset"), "raw_rows", F.col(d).alias("clean_rows")) for d in datasets]
        counts.append(wide.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, counts)


def profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department and title counts and salary statistics of each cleaned dataset."""
    return source_profiles(spark, data_dir).select(
        "dataset", "departments", "titles", "max_salary", "min_salary", "avg_salary", "std_salary"
    )


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven numbered sentences of the profiling report."""
    return report_lines(source_profiles(spark, data_dir)).orderBy("line_no")


def profile_sources(spark: SparkSession, data_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """The profiling job: publish the per-dataset profile and write the eleven-line report.

    The profile is computed once (one scan per input), published, and the report is formatted
    from the published table.
    """
    pub = publisher or Publisher.for_session(spark)
    profiles = pub.publish(source_profiles(spark, data_dir), "profile", csv=False)
    pub.export_text(report_lines(profiles).orderBy("line_no").select("value").coalesce(1), "profile_report")
    return profiles


# Expected answers as DuckDB SQL ---------------------------------------------------------

_PROFILES_SQL = (
    CLEANED_SOURCES_SQL
    + """, counts AS (
  SELECT 'chicago' AS dataset, (SELECT count(*) FROM chicago_payroll) AS raw_rows, (SELECT count(*) FROM chicago) AS clean_rows
  UNION ALL SELECT 'nyc', (SELECT count(*) FROM nyc_payroll), (SELECT count(*) FROM nyc)
  UNION ALL SELECT 'nyc_history', (SELECT count(*) FROM nyc_payroll), (SELECT count(*) FROM nyc_history)
  UNION ALL SELECT 'nyc_jobs', (SELECT count(*) FROM nyc_postings), (SELECT count(*) FROM nyc_jobs)
), jobs_int AS (
  SELECT Department, Title,
         CASE WHEN Salary BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(Salary) AS INTEGER) END AS Salary
  FROM nyc_jobs
), profiles AS (
  SELECT 'chicago' AS dataset, count(DISTINCT row(Department)) AS departments, count(DISTINCT row(Title)) AS titles,
         max(Salary) AS max_salary, min(Salary) AS min_salary, avg(Salary) AS avg_salary, stddev_pop(Salary) AS std_salary
  FROM chicago
  UNION ALL SELECT 'nyc', count(DISTINCT row(Department)), count(DISTINCT row(Title)), max(Salary), min(Salary), avg(Salary), stddev_pop(Salary) FROM nyc
  UNION ALL SELECT 'nyc_history', count(DISTINCT row(Department)), count(DISTINCT row(Title)), max(Salary), min(Salary), avg(Salary), stddev_pop(Salary) FROM nyc_history
  UNION ALL SELECT 'nyc_jobs', count(DISTINCT row(Department)), count(DISTINCT row(Title)), max(Salary), min(Salary), avg(Salary), stddev_pop(Salary) FROM jobs_int
)
"""
)
RETENTION_COUNTS_SQL = _PROFILES_SQL + "SELECT dataset, raw_rows, clean_rows FROM counts"
PROFILE_DATASETS_SQL = (
    _PROFILES_SQL
    + "SELECT dataset, departments, titles, max_salary, min_salary, avg_salary, std_salary FROM profiles"
)
PROFILE_SOURCES_SQL = (
    _PROFILES_SQL
    + """SELECT c.dataset, c.raw_rows, c.clean_rows, p.departments, p.titles, p.max_salary, p.min_salary,
       p.avg_salary, p.std_salary FROM counts c JOIN profiles p ON c.dataset = p.dataset"""
)
