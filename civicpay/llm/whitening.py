"""Whitening of integer vectors along the principal components of their covariance.

The covariance matrix is never formed: Spark multiplies it with a few vectors at a time, in one
pass over the centred data. Its leading eigenvectors come from the Jacobi-Davidson method on top of
those products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.llm.texts import quoted
from civicpay.sources.staging import materialize

COMPONENTS = 32
BLOCK_VECTORS = 2048  # vectors in a row of the packed table
INNER_STEPS = 5  # of MINRES for one correction
MAX_ROUNDS = 200
EPSILON = float(np.finfo(float).eps)
# A component's variance must exceed the rounding error of the products so many times to be told from none.
CLEAR = 1e4

Batches = Iterator[pa.RecordBatch]
Product = Callable[[np.ndarray], np.ndarray]


def _pack(batches: Batches) -> Batches:
    """Vectors of equal length as one binary value per BLOCK_VECTORS, with their ids and sums."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK_VECTORS):
            ids, vectors = batch.slice(begin, BLOCK_VECTORS).columns
            values = vectors.flatten().to_numpy()
            sizes = vectors.value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            for size in np.unique(sizes).tolist():
                chosen = np.flatnonzero(sizes == size)
                block = values[(ends[chosen] - size)[:, None] + np.arange(size)]
                columns = [pa.array([size], pa.int32()), pa.array([len(block)], pa.int64()), pa.ListArray.from_arrays([0, len(block)], ids.take(pa.array(chosen))), pa.array([block.tobytes()]), pa.array([block.sum(axis=0)])]
                yield pa.RecordBatch.from_arrays(columns, names=["dims", "n", "ids", "vectors", "sums"])


class CentredData:
    """Packed vectors with their number and sums, and products with their covariance."""

    def __init__(self, packed: DataFrame):
        dims = packed.agg(F.max("dims")).first()[0] or 0
        self.packed = packed.where(F.col("dims") == dims)
        sums = self.packed.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s")).collect()
        self.sums = np.array([r.s for r in sorted(sums)], np.int64)
        self.n = self.packed.agg(F.sum("n")).first()[0] or 0
        self.total = 0.0  # variance over all dimensions, known after the first product

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times each column of `directions`: one pass, summed by Spark."""
        n, sums, dims = self.n, self.sums, len(self.sums)

        def run(batches: Batches) -> Batches:
            result, squares = np.zeros(directions.shape), 0.0
            for batch in batches:
                for data in batch.column(0):
                    centred = centre(data, n, sums)
                    result += centred.T @ (centred @ directions)
                    squares += float(np.vdot(centred, centred))
            yield pa.RecordBatch.from_arrays([pa.array(range(result.size + 1), pa.int32()), pa.array([*result.ravel(), squares])], names=["place", "value"])

        parts = self.packed.select("vectors").mapInArrow(run, "place int, value double")
        # One row for each entry of a matrix as large as `directions`.
        values = np.array([r.value for r in sorted(parts.groupBy("place").agg(F.sum("value").alias("value")).collect())]) / n
        self.total = float(values[-1])
        return values[:-1].reshape(dims, -1)


def centre(data: pa.BinaryScalar, n: int, sums: np.ndarray) -> np.ndarray:
    """A packed block less the mean. The difference is an exact integer before it is divided by n."""
    return _deviations(data, n, sums) / n


def _deviations(data: pa.BinaryScalar, n: int, sums: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.int64).reshape(-1, len(sums)) * n - sums


def _without(found: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The vectors' parts at right angles to the orthonormal columns of `found`."""
    for _ in range(2):  # the second pass removes what rounding left
        vectors = vectors - found @ (found.T @ vectors)
    return vectors


def _corrections(product: Product, found: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions t of P (A - value) P t = -residual, P being the projection off `found`.

    MINRES for all columns at once: INNER_STEPS of the Lanczos process, each one product with A,
    then the combination of its vectors with the least residual.
    """
    size = np.linalg.norm(residuals, axis=0)
    steps = [-residuals / size]
    bands = np.zeros((residuals.shape[1], INNER_STEPS + 1, INNER_STEPS))
    before, beta = np.zeros_like(residuals), np.zeros(residuals.shape[1])
    for k in range(INNER_STEPS):
        now = steps[-1]
        after = _without(found, product(now) - now * values) - before * beta
        alpha = (now * after).sum(axis=0)
        after = after - now * alpha
        bands[:, k, k] = alpha
        if k:
            bands[:, k - 1, k] = beta
        beta = np.linalg.norm(after, axis=0)
        beta[beta < 1e3 * EPSILON * np.abs(values)] = 0  # the process has ended: nothing new follows
        bands[:, k + 1, k] = beta
        before = now
        steps.append(np.divide(after, beta, out=np.zeros_like(after), where=beta > 0))
    target = np.zeros(INNER_STEPS + 1)
    weights = []
    for band, length in zip(bands, size, strict=True):
        target[0] = length
        weights.append(np.linalg.lstsq(band, target, rcond=None)[0])
    return np.einsum("kdj,jk->dj", np.array(steps[:-1]), np.array(weights))


def leading_eigenpairs(product: Product, dims: int, wanted: int, error: Callable[[], float]) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors in columns.

    Jacobi-Davidson: the Rayleigh-Ritz approximations from a growing subspace are locked once
    their residual is at most `error()`, the rounding error of a product; corrections of the others
    extend the subspace, which restarts from its best vectors when it gets too wide.
    """
    wanted = min(wanted, dims)
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, wanted)))[0]
    image = product(basis)
    for _ in range(MAX_ROUNDS):
        inner = basis.T @ image
        ritz, mixed = np.linalg.eigh((inner + inner.T) / 2)
        order = np.argsort(-ritz)[: 2 * wanted]
        ritz, basis, image = ritz[order], basis @ mixed[:, order], image @ mixed[:, order]
        residuals = _without(locked, image - basis * ritz)
        missing = wanted - len(values)
        done = np.linalg.norm(residuals[:, :missing], axis=0) <= error()
        ready = len(done) if done.all() else int(done.argmin())  # the largest first, so that none is passed over
        locked, values = np.hstack([locked, basis[:, :ready]]), np.concatenate([values, ritz[:ready]])
        if len(values) == wanted:
            order = np.argsort(-values)
            return values[order], locked[:, order]
        ritz, basis, image, residuals = ritz[ready:], basis[:, ready:], image[:, ready:], residuals[:, ready:]
        open_ = np.flatnonzero(~done[ready:])
        known = np.hstack([locked, basis[:, : missing - ready]])
        new = _corrections(product, known, ritz[open_], residuals[:, open_])
        new = _without(np.hstack([locked, basis]), new / np.linalg.norm(new, axis=0))
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10][:, : dims - locked.shape[1] - basis.shape[1]]
        new = np.linalg.qr(_without(np.hstack([locked, basis]), new))[0]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise RuntimeError(f"only {len(values)} of {wanted} eigenvectors reached double precision in {MAX_ROUNDS} rounds")


OUTPUT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the leading components, each scaled to unit variance.

    `vectors` has vec_id and `vector`, an array of longs; other columns are ignored. Rows whose
    vector is null, empty or holds a null take no part, nor do vectors shorter than the longest.
    The others, repeated rows and null ids included, all count for the covariance (divisor n).

    Returns a row for each vector and component, numbered from 1 by falling variance: vec_id,
    component, n, `deviation` (n squared times the vector's squared distance from the mean, exact;
    null beyond a long), `whitened`, `explained` (the component's share of all variance) and
    `identity_error`, the largest entry of the whitened values' covariance less the identity.
    Components without variance are left out, so equal vectors, a single one or none give no rows.
    Equal inputs give the same components up to sign and rounding.
    """
    usable = vectors.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())).select(quoted("vec_id").alias("vec_id"), "vector")
    id_type = usable.schema["vec_id"].dataType.simpleString()
    data = CentredData(materialize(usable.mapInArrow(_pack, f"dims int, n long, ids array<{id_type}>, vectors binary, sums array<long>")))
    schema = f"vec_id {id_type}, {OUTPUT}"
    if data.n < 2:
        return vectors.sparkSession.createDataFrame([], schema)
    error = lambda: 8 * EPSILON * data.total
    values, directions = leading_eigenpairs(data.covariance_times, len(data.sums), components, error)
    clear = values > CLEAR * error()
    values, directions = values[clear], directions[:, clear]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    off = float(np.abs(scaled.T @ data.covariance_times(scaled) - np.eye(len(values))).max())
    n, sums, explained = data.n, data.sums, values / data.total

    def project(batches: Batches) -> Batches:
        for batch in batches:
            for ids, packed in zip(*batch.columns, strict=True):
                deviations = _deviations(packed, n, sums)
                fits = np.square(deviations.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                squares = pa.array(np.square(deviations).sum(axis=1), mask=~fits)
                rows, k = len(deviations), len(values)
                each = pa.array(np.repeat(np.arange(rows), k))
                columns = [ids.values.take(each), np.tile(np.arange(1, k + 1, dtype=np.int32), rows), np.full(rows * k, n), squares.take(each)]
                columns += [(deviations / n @ scaled).ravel(), np.tile(explained, rows), np.full(rows * k, off)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["vec_id", *(c.split()[0] for c in OUTPUT.split(", "))])

    return data.packed.select("ids", "vectors").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All finite embeddings, on a grid of 1/64, whitened along their 32 leading components."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    return whiten(rows.where(finite).select("vec_id", grid.alias("vector")))
