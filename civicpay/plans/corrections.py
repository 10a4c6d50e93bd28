"""Late corrections to the published payroll: files with rows that the yearly extracts lacked.

A correction file adds to the published tables without a new complete run. Its rows lie in partitions of
their own, so a file that is delivered again replaces its rows by the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.functions.dates import four_digit_year
from civicpay.plans import cleaning, harmonize, jobs
from civicpay.plans.cleaning import CLEANED_SOURCES_SQL
from civicpay.sources import tables
from civicpay.sources.catalog import DELIVERY, Publisher
from civicpay.sources.staging import staged

# Published tables that hold NYC payroll rows, each partitioned by delivery.
CORRECTED_TABLES = ("nyc_history", "nyc", "nyc_departments_cleaned", "combined")


def take_in_corrections(publisher: Publisher, raw: DataFrame, rules: DataFrame) -> None:
    """Add the correction files among raw NYC payroll rows to all tables published from the payroll.

    `raw` holds whole files, in any order; rows of the yearly extracts are ignored. A file taken in
    before changes nothing. A run that was stopped is completed by running it again. What is computed
    from the combined table, and the CSV copies, are published anew at the end.
    """
    with staged(jobs.delivered_nyc_rows(raw.where(cleaning.is_correction()))) as rows:
        publisher.take_in(rows.drop("in_year"), "nyc_history")
        year = rows.where("in_year").drop("in_year", "Year")
        publisher.take_in(year, "nyc")
        harmonized = harmonize.harmonize_rows(year, rules, harmonize.NYC)
        publisher.take_in(harmonized, "nyc_departments_cleaned")
        publisher.take_in(harmonize.combine({harmonize.NYC: harmonized}), "combined")
    for name in CORRECTED_TABLES:
        publisher.export_csv(publisher.read(name).drop(DELIVERY), name)
    jobs.publish_from_combined(publisher)


def corrected_years(history: DataFrame) -> DataFrame:
    """Headcount and budget of each fiscal year of the published history, without and with corrections.

    Years whose text is not four digits are one group, null.
    """
    before = F.when(F.col(DELIVERY) == F.lit(cleaning.YEARLY_EXTRACTS), F.col("Salary"))
    return history.groupBy(four_digit_year("Year").alias("Year")).agg(
        F.count(before).alias("headcount_before"),
        F.count("Salary").alias("headcount_after"),
        F.sum(before.cast("bigint")).alias("budget_before"),
        F.sum(F.col("Salary").cast("bigint")).alias("budget_after"),
    )


def take_in_correction_files(spark: SparkSession, data_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """Take the correction files of a data folder into the published tables; returns what they changed."""
    pub = publisher or Publisher.for_session(spark)
    take_in_corrections(pub, tables.nyc_payroll(spark, data_dir), tables.department_rules(spark, data_dir))
    return corrected_years(pub.read("nyc_history"))


def apply_payroll_corrections(spark: SparkSession, data_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """Publish the payroll of the yearly extracts, then take in every correction file.

    Returns each fiscal year's headcount and budget before and after. The published tables then equal
    those of the cleaning and comparison jobs over all rows.
    """
    pub = publisher or Publisher.for_session(spark)
    raw = {name: tables.read_source(spark, data_dir, name) for name in tables.RAW_EXTRACTS}
    raw[tables.NYC_PAYROLL] = raw[tables.NYC_PAYROLL].where(~cleaning.is_correction())
    jobs.publish_cleaned(pub, raw, source=None)
    jobs.publish_comparison(pub, raw, tables.department_rules(spark, data_dir), source=None)
    return take_in_correction_files(spark, data_dir, pub)


# Expected answer as DuckDB SQL ----------------------------------------------------------

APPLY_PAYROLL_CORRECTIONS_SQL = (
    CLEANED_SOURCES_SQL.replace("fiscal_year AS raw_year", "fiscal_year AS raw_year, starts_with(source_file, 'payroll_corrections') AS late")
    + """SELECT CASE WHEN regexp_full_match(Year, '[0-9]{4}') THEN CAST(Year AS INTEGER) END AS Year,
       count(Salary) FILTER (WHERE NOT late) AS headcount_before, count(Salary) AS headcount_after,
       CAST(sum(Salary) FILTER (WHERE NOT late) AS BIGINT) AS budget_before, CAST(sum(Salary) AS BIGINT) AS budget_after
FROM nyc_history GROUP BY 1"""
)
