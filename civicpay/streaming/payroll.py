"""Streaming NYC payroll: cleaned history appended as extracts land, and running totals.

- `stream_history` adds cleaned rows to the published history that the other jobs read. Each landed
  file is a delivery with partitions of its own, so a micro-batch replayed after a failure writes the
  same partitions again.
- `stream_budget` and `stream_headcount` keep running aggregates in the checkpoint's state
  store; each micro-batch republishes the complete (small) aggregate atomically, so a batch
  replayed after a failure rewrites the same table instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicpay.functions.dates import four_digit_year
from civicpay.plans import cleaning
from civicpay.sources.catalog import DELIVERY, Publisher

HISTORY_TABLE = "nyc_history"
BUDGET_TABLE = "nyc_budget_by_year_streamed"
HEADCOUNT_TABLE = "nyc_headcount_by_agency_year_streamed"
BYTES_PER_BATCH = 1024**3
STATE_PARTITIONS = 8


def read_landings(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet extract files of a landing folder, oldest file first.

    A micro-batch takes `files_per_batch` files or, if not given, as many as make up `BYTES_PER_BATCH`.
    Every micro-batch has a fixed cost (its jobs, and a task for each partition of the state), so a
    number of files only suits extracts that are large or few.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.parquet(landing_dir)


def cleaned_history(landed: DataFrame) -> DataFrame:
    """The batch cleaner's filter and columns applied to streamed rows."""
    return cleaning.clean_nyc_history_rows(landed)


def stream_history(
    publisher: Publisher, landed: DataFrame, checkpoint: str, table: str = HISTORY_TABLE
) -> DataFrame:
    """Add the cleaned rows of every file landed so far to the published history; returns the table.

    `landed` is the stream of `read_landings`; files are told apart by name. A complete cleaning run
    replaces the history, streamed rows included, so give each extract to one of the two.
    """
    named = F.col("_metadata.file_name").alias(DELIVERY)
    rows = landed.filter(cleaning.nyc_keep()).select(*cleaning.nyc_columns(), named)
    if not publisher.exists(table):
        publisher.publish(publisher.spark.createDataFrame([], rows.schema), table, partition_by=("Year", DELIVERY), csv=False)
    query = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: publisher.add_deliveries(batch, table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return publisher.read(table).select("Year", "Department", "Title", "Salary")


def _republish_each_batch(publisher: Publisher, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        publisher.publish(batch, table, csv=False)

    return write


@contextmanager
def _few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started within the block keep their state in at most STATE_PARTITIONS partitions.

    Each task of a stateful stream reports figures for every partition of the state, so what reaches
    the driver grows with the square of their number. Totals per year or agency are few rows, already
    summed within each task that reads an extract. A checkpoint keeps the number it was started with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _run_complete(publisher: Publisher, aggregated: DataFrame, checkpoint: str, table: str) -> DataFrame:
    with _few_state_partitions(aggregated.sparkSession):
        query = (
            aggregated.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(_republish_each_batch(publisher, table))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return publisher.read(table)


def running_budget(landed: DataFrame) -> DataFrame:
    """Total salary and headcount per fiscal year over the rows streamed so far."""
    history = cleaned_history(landed).withColumn("Year", four_digit_year("Year"))
    return history.groupBy("Year").agg(
        F.sum(F.col("Salary").cast("bigint")).alias("total_salary"),
        F.count("Salary").alias("headcount"),
    )


def running_headcount(landed: DataFrame) -> DataFrame:
    """Headcount (non-null salaries) and cleaned rows per (Year, agency) streamed so far."""
    return (
        cleaned_history(landed)
        .groupBy("Year", "Department")
        .agg(F.count("Salary").alias("headcount"), F.count(F.lit(1)).alias("employees"))
    )


def stream_budget(publisher: Publisher, landed: DataFrame, checkpoint: str, table: str = BUDGET_TABLE) -> DataFrame:
    """Keep the running yearly budget table current; returns it."""
    return _run_complete(publisher, running_budget(landed), checkpoint, table)


def stream_headcount(
    publisher: Publisher, landed: DataFrame, checkpoint: str, table: str = HEADCOUNT_TABLE
) -> DataFrame:
    """Keep the running (Year, agency) headcount table current; returns it."""
    return _run_complete(publisher, running_headcount(landed), checkpoint, table)


# Expected answers as DuckDB SQL: the final tables after every extract has streamed --------

STREAM_HISTORY_SQL = cleaning.CLEAN_NYC_HISTORY_SQL
RUNNING_BUDGET_SQL = (
    cleaning.CLEANED_SOURCES_SQL
    + """SELECT CASE WHEN regexp_full_match(Year, '[0-9]{4}') THEN CAST(Year AS INTEGER) END AS Year,
       CAST(sum(Salary) AS BIGINT) AS total_salary, count(Salary) AS headcount
FROM nyc_history GROUP BY 1"""
)
RUNNING_HEADCOUNT_SQL = (
    cleaning.CLEANED_SOURCES_SQL
    + "SELECT Year, Department, count(Salary) AS headcount, count(*) AS employees FROM nyc_history GROUP BY ALL"
)
