"""Tables kept current by upserts: new versions are appended and merged when the table is read.

An upsert writes its rows as a run of their own and touches nothing else, so a small batch costs
its own size, however large the table is. Readers see a view that takes the newest version of each
key over all runs.

So that reads stay cheap, runs are merged on a schedule: once `runs_per_level` runs of a level
have gathered, they become one run of the next level. A row is thus rewritten once a level, and
the number of runs grows with the logarithm of the number of upserts.

Taking the newest version twice gives the same rows. An upsert that is repeated after a failure
therefore changes nothing, and neither does a merge that stopped before it let go of the runs it
had merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpay.operators.latest import newest_per_key
from civicpay.sources.catalog import Publisher, ddl, hadoop_fs, literal, qualify

LEVEL, RUN = "merge_level", "merge_run"
ORDER = "merge_order_"  # and a number: what versions of a key are compared by

# Folders of runs this process wrote, per table, and those of them that merges have replaced, oldest first.
_WRITTEN: dict[str, set[str]] = {}
_REPLACED: dict[str, list[list[str]]] = {}


class KeyedTable:
    """A view `name` with the newest version of each key, over the runs in table `name`_runs.

    With the publisher's `retained_versions`, folders that this process wrote are removed once that many
    merges have passed since they were replaced; readers of an older DataFrame keep working until then.
    """

    def __init__(self, publisher: Publisher, name: str, keys: Sequence[str], runs_per_level: int = 8):
        self.publisher = publisher
        self.spark = publisher.spark
        self.name = name
        self.runs_name = f"{name}_runs"
        self.table = publisher.qualified(self.runs_name)
        self.keys = tuple(keys)
        self.runs_per_level = max(2, runs_per_level)

    def read(self) -> DataFrame:
        """The newest version of each key."""
        return self.publisher.read(self.name)

    def runs(self) -> dict[int, list[str]]:
        """The names of the runs of each level."""
        levels: dict[int, list[str]] = {}
        for row in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect():
            level, run = (part.split("=", 1)[1] for part in row.partition.split("/"))
            levels.setdefault(int(level), []).append(run)
        return levels

    def upsert(self, rows: DataFrame, order: Sequence[Column]) -> DataFrame:
        """Add versions of keys, compared by `order`, and return the newest version of each key.

        Columns that the table does not have are left out.
        """
        versions = rows.select("*", *[o.alias(f"{ORDER}{i}") for i, o in enumerate(order)])
        if not self.publisher.exists(self.runs_name):
            self._create(versions, rows.columns)
        self._add_run(versions.select(*self._columns()), level=0)
        self._merge_full_levels()
        return self.read()

    def _columns(self) -> list[str]:
        return [c for c in self.publisher.read(self.runs_name).columns if c not in (LEVEL, RUN)]

    def _create(self, versions: DataFrame, shown: Sequence[str]) -> None:
        root = literal(qualify(self.spark, self.publisher.table_dir(self.runs_name)))
        self.spark.sql(
            f"CREATE TABLE {self.table} ({ddl(versions)}, `{LEVEL}` int, `{RUN}` string) USING parquet PARTITIONED BY (`{LEVEL}`, `{RUN}`) LOCATION {root}"
        )
        compared = ", ".join(f"`{c}`" for c in versions.columns if c.startswith(ORDER))
        row, keys = (", ".join(f"`{c}`" for c in columns) for columns in (shown, self.keys))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.publisher.qualified(self.name)} AS SELECT newest.version.* FROM "
            f"(SELECT max(struct({compared}, struct({row}) AS version)) AS newest FROM {self.table} GROUP BY {keys})"
        )

    def _add_run(self, versions: DataFrame, level: int) -> None:
        """Write the newest version of each key as a run; it is part of the table once it is complete."""
        run = uuid.uuid4().hex
        path = qualify(self.spark, f"{self.publisher.table_dir(self.runs_name)}/{run}")
        compared = [F.col(c) for c in versions.columns if c.startswith(ORDER)]
        newest_per_key(versions, self.keys, compared).write.parquet(path)
        self.spark.sql(f"ALTER TABLE {self.table} ADD PARTITION (`{LEVEL}` = {level}, `{RUN}` = '{run}') LOCATION {literal(path)}")
        self.spark.catalog.refreshTable(self.table)
        _WRITTEN.setdefault(self.table, set()).add(path)

    def _merge_full_levels(self) -> None:
        level = 0
        while len(runs := self.runs().get(level, [])) >= self.runs_per_level:
            merged = self.publisher.read(self.runs_name).where((F.col(LEVEL) == level) & F.col(RUN).isin(runs))
            self._add_run(merged.drop(LEVEL, RUN), level + 1)
            partitions = ", ".join(f"PARTITION (`{LEVEL}` = {level}, `{RUN}` = '{run}')" for run in runs)
            self.spark.sql(f"ALTER TABLE {self.table} DROP {partitions}")
            self.spark.catalog.refreshTable(self.table)
            self._remove_replaced(runs)
            level += 1

    def _remove_replaced(self, runs: Sequence[str]) -> None:
        root = qualify(self.spark, self.publisher.table_dir(self.runs_name))
        written = _WRITTEN.setdefault(self.table, set())
        replaced = _REPLACED.setdefault(self.table, [])
        replaced.append([path for run in runs if (path := f"{root}/{run}") in written])
        while self.publisher.retained_versions and len(replaced) > self.publisher.retained_versions:
            for path in replaced.pop(0):
                fs, jpath = hadoop_fs(self.spark, path)
                fs.delete(jpath, True)
                written.remove(path)
