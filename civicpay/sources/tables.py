"""The raw extracts and the department rules, stored as one Parquet dataset per table.

A data directory holds `nyc_payroll.parquet`, `chicago_payroll.parquet`, `nyc_postings.parquet`
and `department_rules.parquet`. Every raw column is text as extracted (except ids and landing
times), so reading never fails on dirty values; cleaning casts once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NYC_PAYROLL = "nyc_payroll"
CHICAGO_PAYROLL = "chicago_payroll"
NYC_POSTINGS = "nyc_postings"
DEPARTMENT_RULES = "department_rules"

RAW_EXTRACTS = (NYC_PAYROLL, CHICAGO_PAYROLL, NYC_POSTINGS)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Schemas already read from Parquet footers, by (path, fingerprint of its files).
_SCHEMAS: dict[tuple[str, str], StructType] = {}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the Parquet reader.

    The schema is read from the files once and reused while the files are unchanged, which
    spares a footer read on the driver each time a plan is built.
    """
    path = table_path(data_dir, name)
    key = (path, input_fingerprint(spark, data_dir, (name,)))
    schema = _SCHEMAS.get(key)
    if schema is None:
        df = spark.read.parquet(path)
        _SCHEMAS[key] = df.schema
        return df
    return spark.read.schema(schema).parquet(path)


def nyc_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, NYC_PAYROLL)


def chicago_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, CHICAGO_PAYROLL)


def nyc_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, NYC_POSTINGS)


def department_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, DEPARTMENT_RULES)


def input_fingerprint(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A digest of the path, size and modification time of every file behind the tables.

    Only file-system metadata is read, in the JVM on the driver. Adding, removing or replacing a
    file anywhere under a table changes the digest, so results built from equal digests can be
    reused.
    """
    return files_fingerprint(spark, {name: table_path(data_dir, name) for name in names})


def files_fingerprint(spark: SparkSession, paths: dict[str, str]) -> str:
    """`input_fingerprint` of named files or folders anywhere."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for name, location in paths.items():
        path = jvm.org.apache.hadoop.fs.Path(location)
        fs = path.getFileSystem(conf)
        digest.update(name.encode())
        if not fs.exists(path):
            digest.update(b"missing")
            continue
        found, files = [], fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath().toString()}|{file.getLen()}|{file.getModificationTime()}")
        digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()
