"""Job postings: the newest version of each posting, kept current by upsert.

A posting is keyed by (job_id, posting_type). The newest version has the latest
`posting_updated` (read as a time; a missing stamp loses to any dated row), then the latest
`landed_at`. Arrival order does not matter: an older version that lands late never wins.

Selection is an aggregate (`operators.latest`). New versions are appended to the published table,
which takes the newest of each posting when it is read (`sources.keyed`); adding the same rows
twice gives the same postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.functions.dates import leading_us_date, parse_version_time, year_of
from civicpay.operators.latest import newest_per_key
from civicpay.sources import tables
from civicpay.sources.catalog import Publisher
from civicpay.sources.keyed import KeyedTable

POSTING_KEYS = ("job_id", "posting_type")
POSTINGS_TABLE = "nyc_postings_latest"

MERGED_COLUMNS = (
    "job_id",
    "posting_type",
    "agency",
    "business_title",
    "salary_range_from",
    "salary_range_to",
    "salary_frequency",
    "posting_date",
    "posting_updated",
    "landed_at",
)


def version_order() -> list[Column]:
    """Ordering of posting versions: version time (null first), then landing time."""
    return [parse_version_time("posting_updated"), F.col("landed_at")]


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per (job_id, posting_type): its newest version, all raw columns kept."""
    return newest_per_key(rows, POSTING_KEYS, version_order())


def merge_into(publisher: Publisher, incoming: DataFrame, name: str = POSTINGS_TABLE) -> DataFrame:
    """Add posting versions to the published table and return the newest version of each posting."""
    return KeyedTable(publisher, name, POSTING_KEYS).upsert(incoming, version_order())


POSITION_COLUMNS = (
    "job_id",
    "posting_type",
    "posting_updated",
    "landed_at",
    "posting_date",
    "agency",
    "number_of_positions",
)


def open_positions(latest: DataFrame) -> DataFrame:
    """Distinct external postings and advertised positions per posting year and agency."""
    external = latest.filter(F.col("posting_type") == F.lit("External"))
    positions = F.when(F.col("number_of_positions").rlike(r"^[0-9]+\z"), F.col("number_of_positions").try_cast("bigint"))
    return (
        external.withColumn("Year", year_of(leading_us_date("posting_date")))
        .groupBy("Year", "agency")
        .agg(
            F.count_distinct("job_id").alias("postings"),
            F.coalesce(F.sum(positions), F.lit(0).cast("bigint")).alias("positions"),
        )
    )


# Queries over a data directory -------------------------------------------------------------


def merge_postings(spark: SparkSession, data_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """Upsert the posting extract into the published table; returns the newest version of its postings."""
    extract = tables.nyc_postings(spark, data_dir)
    merged = merge_into(publisher or Publisher.for_session(spark), extract)
    return merged.join(extract.select("job_id", "posting_type").distinct(), ["job_id", "posting_type"], "left_semi").select(*MERGED_COLUMNS)


def open_positions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """External postings (newest version each) and positions per posting year and agency."""
    postings = tables.nyc_postings(spark, data_dir).select(*POSITION_COLUMNS)  # not the long descriptions
    return open_positions(newest_versions(postings))


# Expected answers as DuckDB SQL ---------------------------------------------------------

NEWEST_POSTINGS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY job_id, posting_type
    ORDER BY try_strptime(posting_updated, '%Y-%m-%dT%H:%M:%S.%g') DESC NULLS LAST, landed_at DESC) AS rn
  FROM nyc_postings
), latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""
MERGE_POSTINGS_SQL = NEWEST_POSTINGS_SQL + "SELECT " + ", ".join(MERGED_COLUMNS) + " FROM latest"
