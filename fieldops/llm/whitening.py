"""Whiten vectors: project them on the main axes of their covariance, each with unit variance.

The axes come from an incremental eigendecomposition.  Every task holds the spectrum (eigenvalues and
eigenvectors) of the scatter of the vectors it has read, and adds vectors by centred rank-one updates:
the new eigenvalues are the roots of the secular equation, after deflation of entries that don't
change.  Spectra of different tasks are combined by the same updates, a few at a time.  A last pass
over all vectors refines the axes (Rayleigh-Ritz): it sums their covariance in the coordinates found,
which is almost diagonal there, and turns the axes so that it is.

Only matrices of the vectors' width reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.session import checkpoint_root

#: Vectors that are taken together before their scatter is added, and spectra that one task combines.
BLOCK = 1_024
COMBINED = 16
#: Eigenvalues under this part of the largest one count as none.
LEAST_PART = 1e-12


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(d) + z z'`` for rising ``d`` and ``z`` without zeros.

    Each is given as the place of the nearest entry of ``d`` and the distance from it, so that no
    digits are lost where the two are close.
    """
    n = len(d)
    gap = np.append(np.diff(d), z @ z)
    with np.errstate(divide="ignore", over="ignore"):
        middle = 1 + np.sum(z**2 / (d - (d + gap / 2)[:, None]), axis=1)
        # The function rises from one entry of d to the next: a value above zero lies right of the root.
        left = (middle >= 0) | (np.arange(n) == n - 1)
        near = np.where(left, np.arange(n), np.minimum(np.arange(n) + 1, n - 1))
        low = np.where(left, 0.0, -gap / 2)
        high = np.where(left, np.where(np.arange(n) == n - 1, gap, gap / 2), 0.0)
        apart = d - d[near][:, None]
        for _ in range(60):
            at = (low + high) / 2
            above = 1 + np.sum(z**2 / (apart - at[:, None]), axis=1) >= 0
            low, high = np.where(above, low, at), np.where(above, at, high)
    return near, (low + high) / 2


def add_vector(d: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of a scatter (rising eigenvalues ``d``, columns ``axes``) with one more vector."""
    z = vector @ axes
    small = 8 * np.finfo(float).eps * max(d[-1], z @ z)
    axes = axes.copy()
    # Of equal eigenvalues, one axis is turned towards the vector; the others don't change.
    for i in np.flatnonzero(np.diff(d) <= small):
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            axes[:, [i, i + 1]] = axes[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, length
    moved = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > small)
    if not len(moved):
        return d, axes
    poles, weights = d[moved], z[moved]
    near, offset = secular_roots(poles, weights)
    # Differences between every entry of d and every root.
    apart = (poles[:, None] - poles[near]) - offset
    # Weights for which these roots are exact keep the axes at right angles.
    ratio = -apart / np.where(np.eye(len(moved), dtype=bool), 1.0, poles[None, :] - poles[:, None])
    exact = np.copysign(np.sqrt(np.abs(np.prod(ratio, axis=1))), weights)
    turn = exact[:, None] / np.where(apart == 0, np.finfo(float).tiny, apart)
    turn /= np.linalg.norm(turn, axis=0)
    d = d.copy()
    d[moved] = poles[near] + offset
    axes[:, moved] = axes[:, moved] @ turn
    order = np.argsort(d, kind="stable")
    return d[order], axes[:, order]


def add_vectors(d: np.ndarray, axes: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum with many more vectors; they are first reduced to as few as have the same scatter."""
    if len(vectors) > len(d):
        vectors = np.linalg.qr(vectors, mode="r")
    for vector in vectors:
        if vector.any():
            d, axes = add_vector(d, axes, vector)
    return d, axes


class _Centre:
    """The mean ``total / n`` as a whole part and a rest, so that differences from it stay exact."""

    def __init__(self, n: int, total: np.ndarray):
        self.n, self.whole, self.rest = n, total // n, total % n

    def differences(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each vector minus the whole part of the mean, and minus the mean."""
        whole = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) - self.whole
        return whole, whole - self.rest / self.n

    def deviations(self, whole: np.ndarray) -> pa.Array:
        """Sum of ``(n x - total)**2`` of each vector; null where a long can't hold it."""
        rough = np.sum((whole.astype(float) * self.n - self.rest) ** 2, axis=1)
        fits = rough < 2.0**62
        exact = np.where(fits[:, None], whole, 0) * self.n - self.rest
        return pa.array(np.sum(exact**2, axis=1), mask=~fits)


def _sums(rows: DataFrame, column: str) -> np.ndarray:
    """The sum of the arrays in a column, place by place."""
    places = rows.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(places.collect())])


def _covariance(fit: DataFrame, centre: _Centre, axes: np.ndarray) -> np.ndarray:
    """The covariance of all vectors in the coordinates of ``axes``."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            if batch.num_rows:
                there = centre.differences(batch.column("vector"))[1] @ axes
                total += there.T @ there
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["scatter"])

    return _sums(fit.mapInArrow(scatter, "scatter array<double>"), "scatter").reshape(axes.shape[1], -1) / centre.n


def _spectrum(fit: DataFrame, centre: _Centre) -> np.ndarray:
    """Eigenvectors of the vectors' scatter (columns), by rank-one updates in tasks and between them."""
    width = len(centre.whole)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d, axes = np.zeros(width), np.eye(width)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                d, axes = add_vectors(d, axes, centre.differences(batch.column("vector").slice(first, BLOCK))[1])
        yield _packed(d, axes)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _packed(*_combined(row for batch in batches for row in batch.column("spectrum").to_pylist()))

    def _combined(rows) -> tuple[np.ndarray, np.ndarray]:
        d, axes = np.zeros(width), np.eye(width)
        for row in rows:
            d, axes = add_vectors(d, axes, np.array(row).reshape(width, width))
        return d, axes

    def _packed(d: np.ndarray, axes: np.ndarray) -> pa.RecordBatch:
        # Each axis times the root of its eigenvalue: vectors with the same scatter.
        rows = np.sqrt(np.maximum(d, 0))[:, None] * axes.T
        return pa.RecordBatch.from_arrays([pa.array([rows.ravel()])], names=["spectrum"])

    spectra = fit.mapInArrow(local, "spectrum array<double>").checkpoint()
    left = spectra.count()
    while left > COMBINED:
        left = -(-left // COMBINED)
        spectra = spectra.repartition(left).mapInArrow(combine, "spectrum array<double>").checkpoint()
    return _combined(row.spectrum for row in spectra.collect())[1]


def whiten(vectors: DataFrame, components: int = 16, fill: int = 0) -> DataFrame:
    """Each vector on the main axes of all: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``vectors`` holds ``vec_id`` and ``vector`` (whole numbers).  The axes are fitted to the distinct
    vectors, ``n`` in number, and numbered from 1 by falling variance.  ``whitened`` is the vector's
    coordinate there, divided by its standard deviation; ``explained`` is the axis's part of all
    variance.  ``deviation`` is the exact sum of squares of ``n`` times the vector minus the sum of all
    (null where it doesn't fit a long).  ``identity_error`` is one measured figure for the whole result:
    the largest difference between the covariance of ``whitened`` and the identity.

    Rows with a null vector are left out, and a shorter vector has ``fill`` in the places it lacks.
    Axes without variance are left out, so equal vectors, or a single one, give an empty result, as
    does an empty table.  Repeated rows are all returned.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = vectors.where("vector IS NOT NULL").select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    missing = F.array_repeat(F.lit(fill).cast("long"), F.lit(width) - F.size("vector"))
    usable = usable.withColumn("vector", F.concat("vector", missing))
    fit = usable.select("vector").distinct().checkpoint()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                there = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                sums = np.append(there.sum(axis=0), len(there))
                yield pa.RecordBatch.from_arrays([pa.array([sums])], names=["sums"])

    sums = _sums(fit.mapInArrow(total, "sums array<long>"), "sums")
    centre = _Centre(int(sums[-1]), sums[:-1])
    axes = _spectrum(fit, centre)
    variance, turn = np.linalg.eigh(_covariance(fit, centre, axes))
    variance, axes = variance[::-1], (axes @ turn)[:, ::-1]
    kept = int(np.sum(variance[:components] > LEAST_PART * variance[0])) if variance[0] > 0 else 0
    if not kept:
        return spark.createDataFrame([], schema)
    explained = variance[:kept] / variance.sum()
    to_white = axes[:, :kept] / np.sqrt(variance[:kept])
    error = float(np.abs(_covariance(fit, centre, to_white) - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole, there = centre.differences(batch.column("vector"))
            each = pa.array(np.repeat(np.arange(len(there)), kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(there))),
                    pa.array(np.full(len(each), centre.n)), centre.deviations(whole).take(each),
                    pa.array((there @ to_white).ravel()), pa.array(np.tile(explained, len(there))), pa.array(np.full(len(each), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(project, schema)
