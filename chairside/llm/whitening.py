"""Whitening of vectors: turned onto their main directions, each scaled to variance one.

Spark adds up means and the covariance over all vectors; what comes to one place is a square matrix of the
vectors' width. Its eigenvectors are found in single precision and then refined by matrix products in higher
precision (Ogita and Aishima, 2018). Directions whose eigenvalues lie so close together that a step can't tell
them apart are settled by a small eigenproblem of their own (the same authors, 2019).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.shared import saved

#: More precise than double where the machine offers it.
HIGH = np.longdouble
STEPS = 30
#: Vectors turned into arrays at a time.
ROWS = 4096


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors, whole numbers as such."""
    for whole in batches:
        for batch in (whole.slice(k, ROWS) for k in range(0, whole.num_rows, ROWS)):
            vectors = batch.column("vector")
            yield batch.column("vec_id"), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _spread(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the way from the mean; exact for whole numbers, but for multiples of 2 to the power of 64."""
    return vectors * n - sums


def _summed(parts: DataFrame) -> np.ndarray:
    """Add up the rows that each task has made, row by row, and fetch them."""
    kind = dict(parts.dtypes)["entries"]

    def add(rows: pa.Table) -> pa.Table:
        entries = rows.column("entries").combine_chunks()
        total = entries.flatten().to_numpy().reshape(len(entries), -1).sum(axis=0)
        return pa.table({"row": rows.column("row").slice(0, 1), "entries": pa.array([total])})

    rows = parts.groupBy("row").applyInArrow(add, f"row int, entries {kind}").toArrow().sort_by("row")
    return np.array(rows.column("entries").to_pylist())


def _parts(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "entries"])


def sums(vectors: DataFrame) -> np.ndarray:
    """The sum of all vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, rows in _matrices(batches):
            total = rows.sum(axis=0, keepdims=True) + (0 if total is None else total)
        yield from _parts(total)

    return _summed(vectors.mapInArrow(add, f"row int, entries {dict(vectors.dtypes)['vector']}"))[0]


def covariance(vectors: DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    """The covariance of all vectors around their mean, divided by their number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for _, rows in _matrices(batches):
            centred = _spread(rows, n, total) / n
            found = centred.T @ centred + (0 if found is None else found)
        yield from _parts(found)

    found = _summed(vectors.mapInArrow(add, "row int, entries array<double>")) / n
    return (found + found.T) / 2


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, the largest first, and its unit eigenvectors as columns."""
    a = matrix.astype(HIGH)
    size = np.abs(matrix).max() or 1.0
    x = np.linalg.eigh((matrix / size).astype(np.float32))[1].astype(HIGH)
    a, one, best = a / HIGH(size), np.eye(len(a), dtype=HIGH), np.inf
    for _ in range(STEPS):
        r = one - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        error = max(np.abs(r).max(), np.abs(s - np.diag(np.diag(s))).max())
        near = 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(r.astype(float)))
        order = np.argsort(values)
        groups = np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        x = x + x @ np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        for group in (g for g in groups if len(g) > 1):
            own = x[:, group]
            middle = values[group].mean()
            inner = own.T @ (a @ own - middle * own)
            scale = np.abs(inner).max()
            if scale > 0:
                x[:, group] = own @ np.linalg.eigh((inner / scale).astype(float))[1].astype(HIGH)
        if error >= best / 2 and error < 1e-12:
            break
        best = min(best, error)
    x = x + x @ (one - x.T @ x) / 2
    values = np.diag(x.T @ a @ x) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    x = x / np.sqrt((x * x).sum(axis=0))
    return (values[order] * HIGH(size)).astype(float), x[:, order].astype(float)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector on the main components of all, in long form.

    Reads ``vec_id`` and ``vector``, an array of longs or doubles. Vectors that are null or empty, hold a null, a
    NaN or an infinity, or are not as long as most vectors (of equally many, the longest) take no part. Returns
    for each other row and component: ``component`` (from 1, by falling variance), ``n`` (vectors that count),
    ``deviation`` (squared distance from the mean, times ``n`` squared; exact for whole numbers, null where it
    exceeds a long), ``whitened`` (the coordinate), ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of all coordinates is from the identity at most). Components
    without variance are left out, so equal vectors, or one alone, give no rows. Repeated rows count each time.
    """
    kind = "bigint" if dict(vectors.dtypes)["vector"] == "array<bigint>" else "double"
    whole = vectors.select("vec_id", F.col("vector").cast(f"array<{kind}>").alias("vector")).filter(
        "size(vector) > 0 and forall(vector, x -> x is not null and abs(double(x)) < double('infinity'))"
    )
    widths = whole.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
    most = widths.orderBy(F.desc("n"), F.desc("width")).first()
    n, width = (most.n, most.width) if most else (0, 0)
    whole = whole.filter(F.size("vector") == width)
    kept = np.empty(0)
    if n:
        total = sums(whole)
        matrix = covariance(whole, n, total)
        values, directions = refined_eigenvectors(matrix)
        kept = np.flatnonzero(values > values[0] * len(values) * np.finfo(float).eps)[:components] if values[0] > 0 else kept
    if not len(kept):
        return whole.limit(0).selectExpr(
            "vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error"
        )
    scaled = directions[:, kept] / np.sqrt(values[kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _matrices(batches):
            spread = _spread(rows, n, total)
            far = (spread.astype(float) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array((spread * spread).sum(axis=1), mask=far > 9.2e18 if kind == "bigint" else None),
                    pa.array(list(spread / n @ scaled)),
                ],
                ["vec_id", "deviation", "vector"],
            )

    turned = saved(whole.mapInArrow(project, f"vec_id long, deviation {kind}, vector array<double>"), "whitened")
    error = np.abs(covariance(turned, n, sums(turned)) - np.eye(len(kept))).max()
    shares = F.array(*(F.lit(float(values[k] / np.trace(matrix))) for k in kept))
    return turned.select("vec_id", "deviation", F.posexplode("vector").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
