"""Whitening of embeddings by the leading eigenvectors of their covariance.

The covariance is never formed. A Jacobi-Davidson search asks only for its product with a
few vectors, and each product is one pass over the centred rows. The search keeps a small
subspace, takes the best eigenvector estimates in it, and widens it by corrections that solve
a projected equation for each estimate with a few MINRES steps; all estimates share the
passes. Estimates whose residual has fallen to rounding error are locked and taken out of
the search.

Entries are read as fixed-point numbers, so that sums over all rows are exact integers and
don't depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import cut_lineage

COMPONENTS = 8
#: Steps in a unit of an entry, and what keeps the fixed-point entries of usual embeddings positive.
STEPS, SHIFT = 1024, 100_000
#: MINRES steps for each correction; each is a pass over the rows.
INNER_STEPS = 6
#: Largest subspace, in multiples of the wanted components, before it is cut back to the best estimates.
WIDEST, KEPT = 12, 3
_EPS = float(np.finfo("f8").eps)

Product = Callable[[np.ndarray], np.ndarray]


def fixed_point(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the fixed-point entries, of the rows of ``vectors`` (vec_id, embedding) that can be used.

    Vectors that are null, empty, or hold null or non-finite entries are left out, as are those
    of another dimension than most.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.filter(finite & (F.size("vector") > 0)).select("vec_id", F.transform("vector", lambda c: F.floor(STEPS * c) + SHIFT).alias("x"))
    rows = cut_lineage(rows)
    sizes = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    return rows.filter(F.size("x") == (sizes[0]["n"] if sizes else 0))


def _entries(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sum_over_rows(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of ``rows`` of ``part(entries)``, a flat array of fixed length."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_entries(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch({"cell": pa.array(np.arange(len(total))), "value": pa.array(total)})

    cells = rows.select("x").mapInArrow(sums, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toPandas().sort_values("cell")
    return found["value"].to_numpy()


def _minres(apply: Product, wanted: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``wanted``, that share their products."""

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(np.shape(a), np.shape(b))), where=b > _EPS * scale)

    width = wanted.shape[1]
    left = np.linalg.norm(wanted, axis=0)
    scale = 0.0
    found, before, ahead, further = (np.zeros_like(wanted) for _ in range(4))
    now = over(wanted, left)
    reach, cosines, sines = np.zeros(width), [np.ones(width)] * 2, [np.zeros(width)] * 2
    for _ in range(steps):
        image = apply(now)
        own = (now * image).sum(axis=0)
        image = image - own * now - reach * before
        beyond = np.linalg.norm(image, axis=0)
        scale = max(scale, float(np.abs(own).max(initial=0)), float(beyond.max(initial=0)))
        turned = cosines[1] * own - cosines[0] * sines[1] * reach
        length = np.hypot(turned, beyond)
        direction = over(now - sines[0] * reach * further - (sines[1] * own + cosines[0] * cosines[1] * reach) * ahead, length)
        cosines, sines = [cosines[1], over(turned, length)], [sines[1], over(beyond, length)]
        found = found + cosines[1] * left * direction
        left = -sines[1] * left
        further, ahead, before, now, reach = ahead, direction, now, over(image, beyond), beyond
    return found


def _new_directions(candidates: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``candidates`` that ``known`` (orthonormal) lacks."""
    length = np.linalg.norm(candidates, axis=0)
    rest = candidates[:, length > 0] / length[length > 0]
    for _ in range(3):
        rest = rest - known @ (known.T @ rest)
        u, size, _ = np.linalg.svd(rest, full_matrices=False)
        rest = u[:, size > 1e-10]
    return rest


def leading_eigenpairs(product: Product, dimension: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric positive operator.

    ``product`` gives the operator's product with the columns of a matrix. Every residual
    ends at rounding error.
    """
    wanted = min(wanted, dimension)
    locked, values = np.zeros((dimension, 0)), []
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, min(dimension, 2 * wanted))))[0]
    images = product(basis)
    largest = 0.0
    while len(values) < wanted:
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        largest = max(largest, float(ritz[0]))
        missing = min(wanted - len(values), basis.shape[1])
        estimates, residuals = basis[:, :missing], images[:, :missing] - basis[:, :missing] * ritz[:missing]
        residuals = residuals - locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= 8 * np.sqrt(dimension) * _EPS * largest
        # The subspace fills what the locked eigenvectors leave: its estimates can't get better.
        exact |= basis.shape[1] + len(values) >= dimension
        first_open = missing if exact.all() else int(np.argmin(exact))
        locked, values = np.hstack([locked, basis[:, :first_open]]), [*values, *ritz[:first_open]]
        if len(values) >= wanted:
            break
        estimates, residuals, shifts = estimates[:, ~exact], residuals[:, ~exact], ritz[:missing][~exact]
        basis, images = basis[:, first_open:], images[:, first_open:]
        if basis.shape[1] > WIDEST * wanted:
            basis, images = basis[:, : KEPT * wanted], images[:, : KEPT * wanted]

        def project(block: np.ndarray) -> np.ndarray:
            block = block - locked @ (locked.T @ block)
            return block - estimates * (estimates * block).sum(axis=0)

        def corrected(block: np.ndarray) -> np.ndarray:
            block = project(block)
            return project(product(block) - shifts * block)

        steps = _minres(corrected, project(-residuals), INNER_STEPS)
        fresh = _new_directions(np.hstack([project(steps), residuals]), np.hstack([locked, basis]))
        if not fresh.shape[1]:
            # The residuals hold nothing but rounding error.
            open_ = wanted - len(values)
            return np.array([*values, *ritz[first_open : first_open + open_]]), np.hstack([locked, basis[:, :open_]])
        basis, images = np.hstack([basis, fresh]), np.hstack([images, product(fresh)])
    return np.array(values), locked


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the rows it was fitted on.

    ``sums`` holds the exact sum of each fixed-point entry over ``n`` rows, ``trace`` the sum
    of all variances, and the columns of ``directions`` the eigenvectors of ``values``.
    """

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    directions: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.values))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of ``rows`` from :func:`fixed_point` by at most ``components`` eigenvectors.

    Directions in which the rows don't vary are left out, so equal rows, a single row and
    an empty table have no components.
    """
    found = _sum_over_rows(rows, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "long")
    n, sums = (int(found[0]), found[1:].astype("i8")) if len(found) else (0, np.zeros(0, "i8"))
    none = Whitening(n, sums, 0.0, np.zeros(0), np.zeros((len(sums), 0)))
    if not n:
        return none
    trace = float(_sum_over_rows(rows, lambda x: np.array([(none.centred(x) ** 2).sum()]), "double")[0]) / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = none.centred(x)
            return (centred.T @ (centred @ block)).ravel()

        return _sum_over_rows(rows, part, "double").reshape(block.shape) / n

    values, directions = leading_eigenpairs(product, len(sums), components)
    varied = values > len(sums) * _EPS * trace
    return Whitening(n, sums, trace, values[varied], directions[:, varied])


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` from :func:`fixed_point` with ``whitened``, one number for each component of ``model``."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whitened = pa.array(list(model.apply(_entries(batch.column("x")))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, whitened], [*batch.schema.names, "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(turn, f"vec_id {kind}, x array<long>, whitened array<double>")


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, in its worst entry; 0 without components."""
    width = len(model.values)
    if not width:
        return 0.0

    def part(x: np.ndarray) -> np.ndarray:
        whitened = model.apply(x)
        return np.concatenate([whitened.sum(axis=0), (whitened.T @ whitened).ravel()])

    sums = _sum_over_rows(rows, part, "double") / model.n
    mean = sums[:width]
    return float(np.abs(sums[width:].reshape(width, width) - np.outer(mean, mean) - np.eye(width)).max())
