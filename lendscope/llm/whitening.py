"""Whitened embeddings: the leading principal components of all vectors, each scaled to variance one.

The components come from a shifted CholeskyQR factorisation.  A first pass adds
up the vectors as whole numbers, so that centring is exact.  Each further pass
solves the centred rows against the factor found so far and adds up the Gram
matrix of the result, whose Cholesky factor joins the composition R.  Once the
rows are orthonormal, the singular values of R give the eigenvalues of the
covariance and its right singular vectors the components.  The covariance
itself is never decomposed, so small components keep their digits.

Only sums of the vectors' size and its square reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import read_table

COMPONENTS = 8
#: Entries become whole numbers: floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Entries of this size or more would leave the range in which sums are exact and count as not finite.
TOO_LARGE = 2.0 ** 20
PASSES = 6
_UNIT = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What the vectors have in common: their number, their sums, and the scaled components as columns."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def whole_numbers(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of ``size`` entries in the batch, and these vectors as whole numbers."""
    vectors = batch["embedding"]
    places = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(False))
    entries = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = (np.abs(entries) < TOO_LARGE).all(axis=1)  # false for nulls, which are NaN here
    return places[usable], np.floor(entries[usable] * SCALE).astype(np.int64) + OFFSET


def _cells(values: np.ndarray) -> pa.RecordBatch:
    flat = values.ravel()
    return pa.record_batch({"cell": pa.array(np.arange(len(flat))), "value": pa.array(flat)})


def _total(vectors: DataFrame, size: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)`` over all usable vectors, flattened."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = whole_numbers(batch, size)[1]
            if len(rows):
                total = part(rows) if total is None else total + part(rows)
        if total is not None:
            yield _cells(total)

    sums = vectors.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sums.orderBy("cell").collect()])


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor of ``gram``, with the least shift of its diagonal that makes it positive."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * _UNIT * np.trace(gram))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of ``vectors`` (embedding) from all of them; None if none is usable.

    Directions without variance have no component.
    """
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().where("size > 0")
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    counted = _total(vectors, size, "long", lambda x: np.append(len(x), x.sum(axis=0)))
    if not len(counted):
        return None
    n, sums = int(counted[0]), counted[1:].astype(np.int64)

    def gram(change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = change((n * x - sums) / n)
            return rows.T @ rows
        cells = _total(vectors, size, "double", part)
        return cells.reshape(round(len(cells) ** 0.5), -1)

    found = gram(lambda rows: rows)
    varied = np.flatnonzero(np.diag(found) > 0)
    if not len(varied):
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0))
    width = len(varied)
    found = found[np.ix_(varied, varied)]
    r = _factor(found, 11 * (n * width + width * (width + 1)) * _UNIT * np.trace(found))
    for _ in range(PASSES):
        found = gram(lambda rows, r=r: np.linalg.solve(r.T, rows[:, varied].T).T)
        r = _factor(found, 0.0) @ r
        if np.abs(found - np.eye(width)).max() < 1e-10:
            break
    _, spread, directions = np.linalg.svd(r)
    kept = min(components, int((spread > spread[0] * width * 1e-9).sum()))
    directions = directions[:kept]
    # Of the two directions of a component, the one whose largest entry is positive.
    signs = np.sign(directions[np.arange(kept), np.abs(directions).argmax(axis=1)])
    scaled = np.zeros((size, kept))
    scaled[varied] = (directions * signs[:, None]).T * np.sqrt(n) / spread[:kept]
    error = np.abs(gram(lambda rows: rows @ scaled) / n - np.eye(kept)).max()
    return Whitening(n, sums, scaled, spread[:kept] ** 2 / (spread ** 2).sum(), float(error))


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per usable vector of ``vectors`` (vec_id, embedding) and component.

    Columns: vec_id, component (from 1, by falling variance), n (vectors that
    taught the model), deviation (squared distance of n times the vector from
    the sum of all, in whole numbers; null beyond 64 bits), whitened, explained
    (the component's share of all variance) and identity_error (largest entry by
    which the covariance of all whitened vectors misses the identity).

    A vector that is null, has a null or infinite entry, or another length
    than most vectors gives no rows; repeated rows each give their own.  An
    empty table, or vectors that are all equal, give none.  Other columns are
    not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, kept = model.components.shape
        for batch in batches:
            places, x = whole_numbers(batch, size)
            scaled = model.n * x - model.sums
            # The sum wraps round at 64 bits, which leaves every total below 2^63 right.
            exact = (scaled * scaled).sum(axis=1)
            too_large = (scaled.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
            count = len(places)
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(pa.array(np.repeat(places, kept))),
                "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), count)),
                "n": pa.array(np.full(count * kept, model.n)),
                "deviation": pa.array(np.repeat(exact, kept), mask=np.repeat(too_large, kept)),
                "whitened": pa.array((scaled / model.n @ model.components).ravel()),
                "explained": pa.array(np.tile(model.explained, count)),
                "identity_error": pa.array(np.full(count * kept, model.identity_error)),
            })

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), _doubles())
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not model.components.shape[1]:
        return rows.limit(0).mapInArrow(lambda batches: iter(()), schema)
    return rows.mapInArrow(run, schema)


def _doubles() -> F.Column:
    return F.col("embedding").cast("array<double>").alias("embedding")


def run_whitening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whiten all embeddings with the components that all of them give."""
    vectors = read_table(spark, source_dir, "embeddings")
    return whiten(vectors, fit(vectors.select(_doubles())))
