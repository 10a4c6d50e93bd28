"""Exact top-k search by inner product with columnar branch-and-bound.

Candidates are held dimension by dimension. Scores are accumulated over one block of dimensions
after another; after each block, the most a candidate can still gain is the product of the norms
of what remains of both vectors, and candidates that cannot reach any query's k-th best score
are compacted away.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIMENSIONS = 16  # per block
SHARD_VECTORS = 8192
BLOCK_QUERIES = 2048


def best_scores(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query number, candidate number and score of each query's k best, ties to smaller ids.

    `columns` has a row per dimension. A query's own id is no candidate.
    """
    dims = len(columns)
    edges = [*range(0, dims, DIMENSIONS), dims]
    rest_q = np.array([np.sqrt((queries[:, a:].astype(float) ** 2).sum(axis=1)) for a in edges])
    rest_c = np.array([np.sqrt((columns[a:].astype(float) ** 2).sum(axis=0)) for a in edges])
    found: list[tuple[np.ndarray, ...]] = []
    worst = np.full(len(queries), -np.inf)
    best = np.zeros((len(queries), 0))
    for begin in range(0, len(ids), 1024):
        alive = np.arange(begin, min(begin + 1024, len(ids)))
        score = np.zeros((len(queries), len(alive)), columns.dtype)
        for block, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
            score += queries[:, a:b] @ columns[a:b, alive]
            most = score + rest_q[block + 1][:, None] * rest_c[block + 1][alive] * (1 + 1e-9)
            reach = (most >= worst[:, None]).any(axis=0)
            if reach.mean() < 0.75:
                alive, score = alive[reach], score[:, reach]
        own = query_ids[:, None] == ids[alive]
        q, c = np.nonzero((score >= worst[:, None]) & ~own)
        found.append((q, alive[c], score[q, c]))
        top = np.where(own, -np.inf, score)
        best = np.concatenate([best, top], axis=1)
        if best.shape[1] > k:
            best = -np.partition(-best, k - 1, axis=1)[:, :k]
        if best.shape[1] >= k:
            worst = best.min(axis=1)
    q, c, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids[c], -score, q))
    q, c, score = q[order], c[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], c[place < k], score[place < k]


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        empty = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())}
        if not len(queries) or not len(candidates):
            return pa.table(empty)
        x, y = matrix(queries["vector"]), matrix(candidates["other"])
        if not x.shape[1]:
            return pa.table(empty)
        if float(np.abs(x).max()) * float(np.abs(y).max()) * x.shape[1] < 2**53:  # exact in double precision
            x, y = x.astype(float), y.astype(float)
        query_ids, ids = queries["query_id"].to_numpy(), candidates["vec_id"].to_numpy()
        q, c, score = best_scores(x, query_ids, np.ascontiguousarray(y.T), ids, k)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[c], "score": score.astype(np.int64)})

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The k candidates with the largest inner product for each query, found exactly.

    Both tables have `vec_id` long and `vector`, an array of longs. Rows with a null id, a null or
    empty vector or a null component take no part; vectors of different lengths do not meet.
    Queries and candidates meet in blocks: each pair of blocks is one task's work and yields k
    rows a query at most. Scores must fit in a long. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id. With no candidate a query has no row; repeated
    candidate rows each count.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    queries, candidates = queries.where(usable), candidates.where(usable)
    shards = -(-candidates.count() // SHARD_VECTORS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("q_size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("q_block"), spread(shards).alias("q_shard"))
    right = candidates.select("vec_id", F.col("vector").alias("other"), F.size("vector").alias("c_size"), spread(blocks).alias("c_block"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("c_shard"))
    met = left.groupBy("q_size", "q_block", "q_shard").cogroup(right.groupBy("c_size", "c_block", "c_shard")).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on a grid of 1/64."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors)
