"""Header CSV and text files, and SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for an empty field while a file is parsed, which keeps it apart from a quoted empty text.
# The code point is reserved by Unicode never to be a character.
_EMPTY_FIELD = "\ufffe"


def has_breaks_within_fields(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of a CSV file goes on in the next line: some line has an odd quote."""
    return not spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrame:
    """Read a header CSV file or directory of parts; every column is text, unchanged.

    Columns are bound by header name, never by position, and no types are inferred. Quotes
    inside quoted fields are doubled (RFC 4180). An empty field is null, a quoted empty one is empty
    text. A record with more or fewer fields than the header is an error, as are parts with other
    headers.

    With `multiline`, quoted fields may hold line breaks and each file is one task; without it,
    large files are split. By default the files are searched for such breaks first. If records end
    in CR LF, breaks within fields are read as LF.
    """
    if multiline is None:
        multiline = has_breaks_within_fields(spark, path)
    reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
    reader = reader.option("nullValue", _EMPTY_FIELD).option("emptyValue", "").option("mode", "FAILFAST")
    return reader.option("enforceSchema", False).option("multiLine", multiline).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write header CSV parts (quotes doubled, RFC 4180); by default fail if the path exists.

    Values keep their outer white space; null is an empty field, empty text a quoted one.
    """
    writer = df.write.mode(mode).option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one line per row of a single string column."""
    df.write.mode(mode).text(path)


def sql_view(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over named DataFrames, referenced as `{name}` in the query text."""
    return spark.sql(query, **frames)


def write_table(df: DataFrame, name: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> None:
    """Save as a managed catalog table in one write (see `catalog.Publisher` for atomic replacement)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table."""
    return spark.table(name)
