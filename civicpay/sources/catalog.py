"""Publishing results as catalog tables, with header CSV copies.

Each publish writes a complete new version directory and then repoints the catalog table at it
with `ALTER TABLE ... SET LOCATION`, a metadata-only switch. Readers see the old version or the
new one, never a partial write; a job stopped part way leaves only an unreferenced directory,
and rerunning it publishes a fresh complete version. A rerun replaces, never appends.

Partitioned tables are created with partitions discovered from the files, so the same switch
covers them; one partition can be replaced in place with dynamic partition overwrite.

Tables kept current by upserts are in `sources.keyed`.

A DataFrame read from a table keeps reading the version it resolved, so superseded versions are
not removed, unless a publisher is given `retained_versions`: then, of the versions this process
wrote for a table, only that many of the newest are kept. Otherwise old versions are left for the
storage's own retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civicpay.sources.files import write_csv

DEFAULT_DATABASE = "civicpay"
# Partition column of tables that grow by deliveries: which delivery each row came with. A delivery
# taken in again overwrites its own partitions, so its rows count once.
DELIVERY = "delivery"

# Version directories this process wrote and still owns, per table, oldest first.
_WRITTEN_HERE: dict[str, list[str]] = {}


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def qualify(spark: SparkSession, path: str) -> str:
    fs, jpath = hadoop_fs(spark, path)
    return fs.makeQualified(jpath).toString().rstrip("/")


def _prune_own_versions(spark: SparkSession, table_key: str, keep: int) -> None:
    """Remove all but the newest `keep` version directories this process wrote for a table."""
    versions = _WRITTEN_HERE.get(table_key, [])
    while len(versions) > keep:
        old = versions.pop(0)
        fs, jpath = hadoop_fs(spark, old)
        fs.delete(jpath, True)


def literal(text: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _discard_failed_version(spark: SparkSession, table_key: str, path: str) -> None:
    """Remove a version folder whose write failed in this process."""
    versions = _WRITTEN_HERE.get(table_key, [])
    if path in versions:
        versions.remove(path)
        fs, jpath = hadoop_fs(spark, path)
        fs.delete(jpath, True)


def _fields(df: DataFrame) -> set[tuple[str, str]]:
    return {(f.name, f.dataType.simpleString()) for f in df.schema.fields}


def ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


class Publisher:
    """Writes DataFrames as catalog tables in one database, plus header CSV copies."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE, retained_versions: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.retained_versions = retained_versions and max(1, retained_versions)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None, database: str = DEFAULT_DATABASE) -> Publisher:
        """A publisher storing its files under the session's warehouse unless a root is given."""
        if root is None:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = f"{warehouse.rstrip('/')}/{database}_files"
        return cls(spark, root, database)

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table_dir(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def csv_dir(self, name: str) -> str:
        return f"{self.root}/csv/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def location(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        return None

    def built_from(self, name: str) -> str | None:
        """The `source` a table was last published with, or None."""
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)} ('civicpay.source')").collect()
        value = rows[0].value if rows else None
        return value or None

    def read(self, name: str) -> DataFrame:
        """Scan a published table."""
        return self.spark.table(self.qualified(name))

    def new_version_dir(self, name: str) -> str:
        path = qualify(self.spark, f"{self.table_dir(name)}/v-{uuid.uuid4().hex}")
        _WRITTEN_HERE.setdefault(self.qualified(name), []).append(path)
        return path

    def publish(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        csv: bool = True,
        source: str | None = None,
    ) -> DataFrame:
        """Publish `df` as table `name` (atomically replacing it) and return the table.

        `source` names the inputs the table was built from (see `tables.input_fingerprint`);
        it is stored as a table property and read back by `built_from`.
        """
        path = self.new_version_dir(name)
        # Rows of a partition are brought together, so that not every task writes a file for each.
        rows = df.hint("rebalance", *partition_by) if partition_by else df
        writer = rows.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.save(path)
        except Exception:
            _discard_failed_version(self.spark, self.qualified(name), path)
            raise
        self.point_to(name, path, df, partition_by)
        q = self.qualified(name)
        out = self.read(name).select(*df.columns)
        if csv:
            # Not known as complete until its copy is: a job stopped here publishes both again.
            self.spark.sql(f"ALTER TABLE {q} SET TBLPROPERTIES ('civicpay.source' = '')")
            self.export_csv(out.drop(DELIVERY), name)
        self.spark.sql(f"ALTER TABLE {q} SET TBLPROPERTIES ('civicpay.source' = {literal(source or '')})")
        return out

    def point_to(self, name: str, path: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Point table `name` at a complete version directory."""
        q = self.qualified(name)
        previous = self.location(name)
        if previous is not None and _fields(self.read(name)) != _fields(df):
            # A new schema needs a new table definition; the old files are left in place.
            self.spark.sql(f"DROP TABLE {q}")
            previous = None
        if previous is None:
            self._create(name, path, df, partition_by)
        else:
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION {literal(path)}")
        self.spark.catalog.refreshTable(q)
        if self.retained_versions:
            _prune_own_versions(self.spark, q, self.retained_versions)

    def _create(self, name: str, path: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        q = self.qualified(name)
        parts = ""
        if partition_by:
            parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        conf_key = "spark.sql.hive.manageFilesourcePartitions"
        before = self.spark.conf.get(conf_key, None)
        # Partitions are discovered from the files so that repointing the table is atomic.
        self.spark.conf.set(conf_key, "false")
        try:
            self.spark.sql(f"CREATE TABLE {q} ({ddl(df)}) USING parquet{parts} LOCATION {literal(path)}")
        finally:
            if before is None:
                self.spark.conf.unset(conf_key)
            else:
                self.spark.conf.set(conf_key, before)

    def replace_partition(self, df: DataFrame, name: str, column: str, value: str) -> DataFrame:
        """Overwrite all rows with one value of a table's first partition column by `df`.

        `df` may have no rows. Returns the table with the columns in the order of `df`.
        """
        view = f"replacement_{uuid.uuid4().hex}"
        df.createOrReplaceTempView(view)
        columns = ", ".join(f"`{c}`" for c in self.read(name).columns if c != column)
        finer = "".join(f", `{c}`" for c in self.partition_columns(name) if c != column)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION (`{column}` = {literal(value)}{finer}) SELECT {columns} FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.read(name).select(*df.columns)

    def partition_columns(self, name: str) -> list[str]:
        return self._layout(name)[1]

    def _layout(self, name: str) -> tuple[list[str], list[str]]:
        """All columns and the partition columns of a table, from the catalog alone: its files are not listed."""
        described = [r.col_name for r in self.spark.sql(f"DESCRIBE TABLE {self.qualified(name)}").collect()]
        if "# Partition Information" not in described:
            return described, []
        end = described.index("# Partition Information")
        return described[:end], described[end + 2 :]

    def take_in(self, df: DataFrame, name: str) -> DataFrame:
        """Add deliveries to a table that is partitioned by DELIVERY, and return the table.

        Only the partitions that `df` has rows for are written, each as a whole, so taking in the
        same delivery again leaves the table as it is. The table then no longer counts as built
        from its former source alone.
        """
        self.add_deliveries(df, name)
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.read(name)

    def add_deliveries(self, df: DataFrame, name: str) -> None:
        """`take_in` without returning the table, whose files are then only listed once it is read.

        Adding many deliveries one after the other costs their own size, however large the table is.
        """
        columns, partitions = self._layout(name)
        if DELIVERY not in partitions:
            raise ValueError(f"{name} is not partitioned by {DELIVERY}")
        forget_source = f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('civicpay.source' = '')"
        self.spark.sql(forget_source)
        rows = df.select(*columns).hint("rebalance", *partitions)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
        writer.parquet(self.location(name))
        # Altering a table also drops the session's cached list of its files, without making a new one.
        self.spark.sql(forget_source)

    def export_csv(self, df: DataFrame, name: str) -> None:
        """Header CSV copy of a published table, replacing the previous copy."""
        write_csv(df, self.csv_dir(name), mode="overwrite")

    def export_text(self, df: DataFrame, name: str) -> str:
        """Text copy (one line per row) of a single string column; returns its directory."""
        path = f"{self.root}/text/{name}"
        df.write.mode("overwrite").text(path)
        return path
