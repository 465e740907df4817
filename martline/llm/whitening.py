"""Whitens embeddings on the leading principal components of a table.

Vectors are laid on a grid of 1/64, so that their number and sums are exact. The covariance
is summed up by Spark; its size depends on the dimensions alone. Its leading eigenvalues are
found by slicing the spectrum: the signs of D in LDL^T of the matrix less a shift tell how
many eigenvalues lie above the shift, which isolates each one. Rayleigh quotient iteration
then converges within a few steps, and counts beside every result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.session import staged

GRID = 64
COMPONENTS = 16
TINY = 1e-10  # of the trace: eigenvalues below are taken for zero


@dataclass
class Whitening:
    """What ``fit_whitening`` found; vectors and values are empty for a table without variance."""

    n: int  # different vectors
    sums: np.ndarray  # of each dimension, on the grid
    vectors: np.ndarray  # a column each component
    values: np.ndarray  # falling eigenvalues
    trace: float
    identity_error: float = 0.0

    @property
    def weights(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / n, by whole numbers first so that no digit is lost."""
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of LDL^T of ``matrix - shift * I``.

    A pivot near zero would spoil those after it, so the shift is then moved a little.
    """
    scale = np.abs(matrix).max()
    while True:
        rest, above = matrix - shift * np.eye(len(matrix)), 0
        for k in range(len(matrix)):
            pivot = rest[k, k]
            if abs(pivot) <= 1e-12 * scale:
                break
            above += pivot > 0
            column = rest[k + 1:, k]
            rest[k + 1:, k + 1:] -= np.outer(column, column / pivot)
        else:
            return int(above)
        shift += 3e-12 * scale


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to those found."""
    scale, eye = np.trace(matrix), np.eye(len(matrix))

    def towards(vector: np.ndarray, shift: float) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - shift * eye, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + 1e-15 * scale) * eye, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        return vector / np.linalg.norm(vector)

    vector = np.random.default_rng(0).standard_normal(len(matrix))
    for _ in range(4):  # with a fixed shift, to settle on the nearest eigenvalue
        vector = towards(vector, shift)
    error = np.inf
    for _ in range(20):
        value = vector @ matrix @ vector
        last, error = error, np.linalg.norm(matrix @ vector - value * vector)
        if error <= 1e-16 * scale or error >= last:
            break
        vector = towards(vector, value)
    return float(vector @ matrix @ vector), vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above zero of a covariance, falling, and their unit vectors."""
    trace = np.trace(matrix)
    count = min(count, count_above(matrix, TINY * trace)) if trace > 0 else 0
    values, vectors = np.zeros(0), np.zeros((len(matrix), 0))
    for k in range(1, count + 1):
        low, high = 0.0, 1.01 * trace  # the k-th value lies between,
        below, over = len(matrix), 0  # and so many lie above either end
        while True:
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            low, high, below, over = (middle, high, above, over) if above >= k else (low, middle, below, above)
            equal = high - low < 1e-12 * trace  # values this close count as one
            if not equal and (below - over > 1 or high - low > 1e-3 * high):
                continue
            value, vector = _refine(matrix, (low + high) / 2, vectors)
            if equal or low <= value <= high:
                break  # otherwise a neighbour was nearer: narrow the bracket
        values, vectors = np.append(values, value), np.column_stack((vectors, vector))
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    for k, value in enumerate(values, 1):
        if not count_above(matrix, value + 1e-10 * trace) < k <= count_above(matrix, value - 1e-10 * trace):
            raise ArithmeticError(f"component {k} is not the {k}-th largest")
    return values, vectors


def on_grid(vector_col: str) -> Column:
    """The vector in whole steps of the grid; null if it is null, empty or not all finite."""
    vector = F.col(vector_col)
    fine = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when((F.size(vector) > 0) & fine, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def _products(fit: DataFrame, model: Whitening, weights: np.ndarray) -> np.ndarray:
    """Mean products of all pairs of columns of the centred vectors times ``weights``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((weights.shape[1],) * 2)
        for batch in batches:
            x = model.centred(batch["x"].flatten().to_numpy().reshape(-1, len(weights))) @ weights
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "products": list(total)})

    rows = (fit.select("x").mapInArrow(add, "i int, products array<double>")
            .select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product")))
    out = np.zeros((weights.shape[1],) * 2)
    for i, j, total in rows.collect():  # one value for each pair of dimensions
        out[i, j] = total / model.n
    return out


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the leading components of all different vectors of a table, each taken once.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those
    of another length than most.
    """
    x = vectors.select(on_grid(vector_col).alias("x")).filter("x IS NOT NULL")
    x = staged(x.distinct(), "distinct-vectors")
    sizes = x.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    fit = x.filter(F.size("x") == sizes["size"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sizes["size"], np.int64)
        for batch in batches:
            total += batch["x"].flatten().to_numpy().reshape(-1, len(total)).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "total": total})

    sums = dict(fit.mapInArrow(add, "i int, total long").groupBy("i").agg(F.sum("total")).collect())
    model = Whitening(sizes["count"], np.array([sums[i] for i in range(sizes["size"])]), np.zeros((sizes["size"], 0)), np.zeros(0), 0.0)
    covariance = _products(fit, model, np.eye(sizes["size"]))
    covariance = (covariance + covariance.T) / 2
    model.trace = float(np.trace(covariance))
    model.values, model.vectors = leading_components(covariance, components)
    if len(model.values):
        model.identity_error = float(np.abs(_products(fit, model, model.weights) - np.eye(len(model.values))).max())
    return model


def with_whitening(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", as_name: str = "whitening") -> DataFrame:
    """The rows with a vector that fits the model, and the struct ``as_name``: deviation, whitened.

    ``whitened`` has the vector's value on each component, with mean 0 and variance 1 over the
    different vectors. ``deviation`` is the exact squared distance from the mean, times n squared
    and in steps of the grid; null if it is too large for a long. All columns stay; one called
    ``as_name`` is replaced.
    """
    @F.pandas_udf("deviation long, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        x = np.stack(x) if len(x) else np.zeros((0, len(model.sums)), np.int64)
        far = model.n * x - model.sums
        fits = (far.astype(float) ** 2).sum(axis=1) < 9e18
        return pd.DataFrame({"deviation": pd.Series((far * far).sum(axis=1)).astype("Int64").where(fits),
                             "whitened": list(model.centred(x) @ model.weights)})

    x = on_grid(vector_col)
    fitting = vectors.filter(F.coalesce(F.size(x) == len(model.sums), F.lit(False)) if model.n else F.lit(False))
    return fitting.withColumn(as_name, project(x))
