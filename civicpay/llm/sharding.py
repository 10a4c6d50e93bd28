"""Dividing a corpus into shards of limited size by extendible hashing.

A directory is indexed by the first bits of a key's hash. It starts with the bits that the total
size needs; only a bucket over the limit is split, on one more bit, until every shard fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.llm.texts import quoted

SHARD_BYTES = 64 * 1024 * 1024


def split_bucket(hashes: np.ndarray, sizes: np.ndarray, depth: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits and bytes of each key's shard; `hashes` are sorted 63-bit values that share `depth` bits."""
    sums = np.concatenate([[0], np.cumsum(sizes)])
    depths, totals = np.zeros(len(hashes), np.int32), np.zeros(len(hashes), np.int64)
    open_buckets = [(0, len(hashes), depth)] if len(hashes) else []
    while open_buckets:
        a, b, bits = open_buckets.pop()
        if sums[b] - sums[a] <= limit or hashes[a] == hashes[b - 1]:
            depths[a:b], totals[a:b] = bits, sums[b] - sums[a]
            continue
        upper = ((int(hashes[a]) >> (63 - bits) << 1) | 1) << (62 - bits)  # where the next bit turns 1
        middle = a + int(np.searchsorted(hashes[a:b], upper))
        open_buckets += [(x, y, bits + 1) for x, y in ((a, middle), (middle, b)) if x < y]
    return depths, totals


def _split(depth: int, limit: int) -> Callable[[pa.Table], pa.Table]:
    def run(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("hash")
        hashes = bucket["hash"].to_numpy()
        depths, totals = split_bucket(hashes, bucket["bytes"].to_numpy(), depth, limit)
        return pa.table({"hash": hashes, "shard_bits": depths, "shard_bytes": totals})

    return run


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """Give every row a shard of at most `limit` bytes of text.

    Returns the rows of `docs` with `n_bytes`, `shard` (its hash prefix as 0s and 1s), `shard_bits`
    and `shard_bytes`; columns of these names are replaced. Rows with equal keys, null ones too,
    stay together, so a single key with more than `limit` bytes has a shard of its own over the
    limit. A null text has 0 bytes. An empty table gives an empty table.
    """
    added = ("n_bytes", "shard", "shard_bits", "shard_bytes")
    own = [quoted(c) for c in docs.columns if c.lower() not in added]
    size = F.coalesce(F.octet_length(quoted(text)), F.lit(0)).cast("long")
    code = F.shiftrightunsigned(F.xxhash64(quoted(key)), 1)
    keys = docs.select(code.alias("hash"), size.alias("bytes")).groupBy("hash").agg(F.sum("bytes").alias("bytes"))
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(total, 1) / limit)))
    directory = keys.groupBy(F.shiftright("hash", 63 - depth).alias("bucket")).applyInArrow(_split(depth, limit), "hash long, shard_bits int, shard_bytes long")
    rows = docs.select(*own, size.alias("n_bytes"), code.alias("_text_hash"))
    placed = rows.join(directory.withColumnRenamed("hash", "_text_hash"), "_text_hash")
    prefix = F.expr("substring(lpad(bin(_text_hash), 63, '0'), 1, shard_bits)")
    return placed.withColumn("shard", prefix).select(*own, *added)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text, its shard, and the shard's depth and size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs)
