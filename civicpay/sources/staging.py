"""Computing an intermediate result once and cutting its lineage.

Results read by several later steps are written once as Parquet into the folder the cluster
names in `spark.checkpoint.dir` (shared storage) and read back from there. Parquet keeps the
stage columnar, so later steps read only the columns they use, and a lost executor costs a
re-read of those files rather than a recomputation from the raw extracts.

`materialize` leaves the stage in place (the returned DataFrame keeps reading it);
`staged` removes it when the block that used it ends, for stages that do not outlive a job;
`temporary_stages` removes all stages that were materialized within a block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from the SparkContext or `spark.checkpoint.dir`."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def _stage_path(spark: SparkSession) -> str:
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("spark.checkpoint.dir is not set: set it to a folder on shared storage")
    return f"{base.rstrip('/')}/civicpay-stage-{uuid.uuid4().hex}"


# Stages to remove when their block ends, for each open `temporary_stages`, innermost last.
_TEMPORARY: list[list[str]] = []


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a stage folder that this process wrote."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def materialize(df: DataFrame, keep: bool = False) -> DataFrame:
    """Compute `df` once into the checkpoint folder and return it read from there.

    With `keep`, the stage outlives a surrounding `temporary_stages`.
    """
    spark = df.sparkSession
    path = _stage_path(spark)
    if _TEMPORARY and not keep:
        _TEMPORARY[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the stages materialized within the block when it ends.

    Nothing that is used after the block may read them: materialize the block's result with `keep`.
    """
    _TEMPORARY.append([])
    try:
        yield
    finally:
        for path in _TEMPORARY.pop():
            _remove(spark, path)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """`materialize` for the duration of a block; the stage is removed when the block ends."""
    spark = df.sparkSession
    path = _stage_path(spark)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        _remove(spark, path)
