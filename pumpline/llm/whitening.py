"""Whitens vectors along their principal components, found by a block Jacobi-Davidson method.

The covariance matrix is never formed: each step multiplies it with a few columns
in one pass over the centred vectors. Rayleigh-Ritz on a growing subspace gives
estimates, MINRES solves the projected correction equation of every estimate that
isn't exact yet, and the corrections widen the subspace. Exact ones are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.session import stored

#: Products with the covariance in one solution of the correction equations.
INNER_STEPS = 4
ROUNDS = 200


def minimal_residual(operator: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for all columns of ``right`` at once: ``steps`` products with a symmetric ``operator``."""
    size = np.linalg.norm(right, axis=0)
    basis, reduced = [right / size], np.zeros((right.shape[1], steps + 1, steps))
    for k in range(steps):
        ahead = operator(basis[k])
        if k:
            ahead -= reduced[:, k - 1, k] * basis[k - 1]
        reduced[:, k, k] = (ahead * basis[k]).sum(axis=0)
        ahead -= reduced[:, k, k] * basis[k]
        length = np.linalg.norm(ahead, axis=0)
        length[length < 1e-14 * np.abs(reduced).max(axis=(1, 2))] = 0
        reduced[:, k + 1, k] = length
        if k + 1 < steps:
            reduced[:, k, k + 1] = length
        basis.append(np.where(length > 0, ahead / np.where(length > 0, length, 1), 0))
    first = np.eye(steps + 1, 1)[:, 0]
    weights = np.stack([np.linalg.lstsq(t, s * first, rcond=None)[0] for t, s in zip(reduced, size, strict=True)])
    return np.einsum("ck,kdc->dc", weights, np.stack(basis[:steps]))


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit vectors, from products with it alone."""
    count = min(count, width)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(width, count)))[0]
    image = product(basis)
    for _ in range(ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        turn = turn[:, ::-1]
        values, vectors = values[::-1][:count], basis @ turn[:, :count]
        residual = image @ turn[:, :count] - vectors * values
        rounding = 16 * width * np.finfo(float).eps * abs(values[0])
        loose = np.linalg.norm(residual, axis=0) > rounding
        if not loose.any() or basis.shape[1] == width:
            return values, vectors
        if basis.shape[1] > 4 * count:
            kept = turn[:, : 2 * count]
            basis, image = basis @ kept, image @ kept

        def projected(x: np.ndarray) -> np.ndarray:
            x = x - vectors @ (vectors.T @ x)
            x = product(x) - x * values[loose]
            return x - vectors @ (vectors.T @ x)

        new = minimal_residual(projected, -residual[:, loose], INNER_STEPS)
        new = new[:, np.linalg.norm(new, axis=0) > 0]
        new /= np.linalg.norm(new, axis=0)
        for _ in range(2):
            new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
        new = new[:, : width - basis.shape[1]]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"{int(loose.sum())} eigenvectors did not reach double precision")


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Every vector along the leading principal components, scaled to unit variance.

    Entries count as ``floor(scale * x) + offset``. A vector that is null or holds
    a null or non-finite entry takes no part; missing trailing entries count as 0,
    and repeated rows count each time. Directions without variance are no
    components, so equal vectors, or a single one, give no rows.

    Returns, for each vector and component (from 1, by falling variance):
    ``vec_id``, ``component``, ``n`` (vectors that take part), ``deviation`` (n squared
    times the squared distance from the mean, exact; null outside 64 bits),
    ``whitened``, ``explained`` (share of the whole variance) and ``identity_error``
    (largest difference between the covariance of all ``whitened`` values and the
    identity). Other columns are ignored.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")) + offset)
    usable = stored(vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("x")), "whole-vectors")
    n, width = usable.agg(F.count("*"), F.max(F.size("x"))).first()
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    entries = usable.select(F.posexplode("x").alias("place", "entry"), F.size("x").alias("size"))
    sums = {r.place: int(r.total) + offset * (n - r.held) for r in entries.groupBy("place").agg(F.sum(F.col("entry").cast("decimal(38,0)")).alias("total"), F.count("*").alias("held")).collect()}
    total = np.array([sums[k] for k in range(width)], dtype=object)

    def centred(column: pa.Array) -> np.ndarray:
        """n times the distance of each entry from its mean, as exact whole numbers."""
        rows = np.full((len(column), width), offset, dtype=np.int64)
        rows[np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]] = column.flatten().to_numpy()
        fits = len(rows) == 0 or (int(np.abs(rows).max()) + 1) * n < 1 << 62
        return rows * n - total.astype(np.int64) if fits else rows.astype(object) * n - total

    def summed(of_batch: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        """Sum over all vectors of a small matrix that each batch of centred ones gives."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = np.zeros(shape)
            for batch in batches:
                own += of_batch(centred(batch.column("x")).astype(float) / n)
            yield pa.RecordBatch.from_pydict({"cell": np.arange(own.size), "part": own.ravel()})

        cells = usable.select("x").mapInArrow(partial, "cell long, part double").groupBy("cell").agg(F.sum("part")).toArrow()
        out = np.zeros(shape)
        out.ravel()[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
        return out

    variance = float(summed(lambda rows: np.array([[(rows * rows).sum()]]), (1, 1))[0, 0]) / n
    if variance == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    values, axes = leading_eigenvectors(lambda u: summed(lambda rows: rows.T @ (rows @ u), u.shape) / n, width, components)
    real = values > 16 * width * np.finfo(float).eps * values[0]
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])
    count = len(values)
    ones = lambda rows: np.column_stack([rows @ axes, np.ones(len(rows))])
    moments = summed(lambda rows: ones(rows).T @ ones(rows), (count + 1, count + 1)) / n
    error = float(np.abs(moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = centred(batch.column("x"))
            small = len(rows) == 0 or int(np.abs(rows).max()) ** 2 * width < 1 << 63
            squares = (rows * rows if small else rows.astype(object) ** 2).sum(axis=1).tolist()
            deviation = pa.array([d if d < 1 << 63 else None for d in squares], pa.int64())
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            constant = lambda value: np.full(len(rows) * count, value)
            columns = [batch.column("vec_id").take(each), np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows)), constant(n), deviation.take(each)]
            columns += [(rows.astype(float) / n @ axes).ravel(), np.tile(values / variance, len(rows)), constant(error)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=batch_names)

    batch_names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return usable.mapInArrow(project, schema)
