"""Approximate nearest neighbours by inner product with an adaptive scan over dimensions.

One more coordinate gives all vectors the same length, so that the largest inner product belongs to the
smallest distance. Vectors are dealt to lists around centres that k-means finds on a bounded sample. Within
each list that a query probes, all vectors are turned by one random rotation and compared a block of columns
at a time: after each block a test tells from the partial distance whether the full one can still be among
the best, and most candidates are given up early (Gao and Long, "ADSampling", 2023).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.shared import saved

#: Vectors that the centres are trained on at most, and centres at most.
SAMPLE, LISTS = 20_000, 512
#: Share of the lists that a query probes, and the fewest.
PROBED, LEAST = 0.6, 16
#: Columns compared at a time, and how sure the test must be to give a candidate up.
BLOCK, SURE = 16, 2.1
#: Vectors and queries of a list that one task compares.
VECTORS, QUERIES = 8192, 1024
#: Pairs of query and vector compared at a time, and the share of them below which those left are compared one by one.
PAIRS, FEW = 1 << 18, 0.05


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add the coordinate that makes each vector as long as the longest."""
    rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


def _centres(vectors: np.ndarray, count: int) -> np.ndarray:
    centres = vectors[np.random.default_rng(6).permutation(len(vectors))[:count]]
    for _ in range(8):
        near = _squares(vectors, centres).argmin(axis=1)
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, vectors)
        centres = np.where(size[:, None] > 0, total / np.maximum(1, size)[:, None], centres)
    return centres


def _dealer(centres: np.ndarray, longest: float, probes: int) -> Callable:
    """Give each vector the lists nearest to it: one to lie in, or several to search."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x.slice(k, 4096) for x in batches for k in range(0, len(x), 4096)):
            own = _matrix(batch.column("embedding"))
            full = levelled(own, longest) if probes == 1 else np.pad(own, ((0, 0), (0, 1)))
            near = np.argpartition(_squares(full, centres), probes - 1, axis=1)[:, :probes]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("embedding"),
                    pa.array(list(near.astype(np.int32)), pa.list_(pa.int32())),
                ],
                ["vec_id", "embedding", "lists"],
            )

    return deal


def best_in_list(queries: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and vector that may be among a query's ``count`` nearest; both sides are rotated alike.

    All queries are compared with all vectors by matrix products, until so few pairs are left that these are
    cheaper one by one.
    """
    width, every = vectors.shape[1], np.arange(len(queries))
    near = 1e-12 * max(1, (vectors[0] ** 2).sum())
    partial = np.maximum(0, _squares(queries[:, :BLOCK], vectors[:, :BLOCK]))
    limit = np.full(len(queries), np.inf)
    if len(vectors) > count:
        # The nearest by the first block bound how far the nearest by all columns can be.
        likely = np.argpartition(partial, count - 1, axis=1)[:, :count]
        limit = ((vectors[likely] - queries[every, None]) ** 2).sum(axis=2).max(axis=1)

    def allowed(end: int) -> np.ndarray:
        return limit * ((1 + SURE / np.sqrt(end)) ** 2 * end / width if end < width else 1 + 1e-9) + near

    begin = min(width, BLOCK)
    alive = partial <= allowed(begin)[:, None]
    while begin < width and alive.mean() > FEW:
        end = min(width, begin + BLOCK)
        partial += _squares(queries[:, begin:end], vectors[:, begin:end])
        alive &= partial <= allowed(end)[:, None]
        begin = end
    asks, at = np.nonzero(alive)
    partial = partial[asks, at]
    while begin < width:
        end = min(width, begin + BLOCK)
        partial = partial + ((vectors[at, begin:end] - queries[asks, begin:end]) ** 2).sum(axis=1)
        keep = partial <= allowed(end)[asks]
        asks, at, partial = asks[keep], at[keep], partial[keep]
        begin = end
    return asks, at


def _searcher(longest: float, count: int) -> Callable:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(vectors) and len(queries):
            ids, own = vectors.column("vec_id").to_numpy(), _matrix(vectors.column("embedding"))
            query_ids, asked = queries.column("vec_id").to_numpy(), _matrix(queries.column("embedding"))
            turn = np.linalg.qr(np.random.default_rng(7).normal(size=(own.shape[1] + 1,) * 2))[0]
            turned, asked_turned = levelled(own, longest) @ turn, np.pad(asked, ((0, 0), (0, 1))) @ turn
            step = max(1, PAIRS // len(own))
            for begin in range(0, len(asked), step):
                asks, at = best_in_list(asked_turned[begin : begin + step], turned, count + 1)
                asks = asks + begin
                other = ids[at] != query_ids[asks]
                asks, at = asks[other], at[other]
                score = (own[at] * asked[asks]).sum(axis=1)
                order = np.lexsort((ids[at], -score, asks))
                asks, at, score = asks[order], at[order], score[order]
                top = np.arange(len(asks)) - np.searchsorted(asks, asks) < count
                found.append((query_ids[asks[top]], ids[at[top]], score[top]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [[], [], []]
        kinds = pa.int64(), pa.int64(), pa.float64()
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(embeddings: DataFrame, is_query: str | Column, count: int = 20) -> DataFrame:
    """For each row chosen by ``is_query`` the ``count`` other rows with the largest inner product.

    Reads ``vec_id`` and ``embedding``; all vectors have as many components. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score`` (the inner product in double precision); ties go to the smaller
    ``vec_id``. Null and zero vectors and those with a null or non-finite component take no part. An empty
    table gives an empty result. Lists too long for one task are split, and every vector is in one.
    """
    condition = F.expr(is_query) if isinstance(is_query, str) else is_query
    sound = F.expr(
        "embedding is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = embeddings.filter(sound).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(condition, F.lit(False)).alias("asks")
    )
    total, longest = rows.agg(
        F.count("*"), F.max(F.expr("sqrt(aggregate(embedding, 0D, (a, x) -> a + x * x))"))
    ).first()
    schema = "query_id long, vec_id long, score double"
    if not total:
        return embeddings.sparkSession.createDataFrame([], schema).selectExpr("query_id", "1 rank", "vec_id", "score")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    centres = _centres(levelled(_matrix(sample.column("embedding")), longest), min(LISTS, max(1, int(total**0.5))))
    probes = min(len(centres), max(LEAST, int(PROBED * len(centres))))

    dealt = "vec_id long, embedding array<double>, lists array<int>"
    plain = rows.select("vec_id", "embedding")
    held = saved(plain.mapInArrow(_dealer(centres, longest, 1), dealt).selectExpr("vec_id", "embedding", "lists[0] list"), "index")
    asked = saved(rows.filter("asks").select("vec_id", "embedding").mapInArrow(_dealer(centres, longest, probes), dealt), "queries")
    asked = asked.select("vec_id", "embedding", F.explode("lists").alias("list"))
    parts = (
        held.groupBy("list").agg(F.ceil(F.count("*") / VECTORS).alias("v_parts"))
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).alias("q_parts")), "list")
    )
    # Every part of a list's vectors meets every part of its queries once.
    own, other = "pmod(xxhash64(vec_id), {0}_parts) {0}", "explode(sequence(0, {0}_parts - 1)) {0}"
    vectors = held.join(parts, "list").selectExpr("vec_id", "embedding", "list", own.format("v"), other.format("q"))
    queries = asked.join(parts, "list").selectExpr("vec_id", "embedding", "list", own.format("q"), other.format("v"))
    found = (
        vectors.groupBy("list", "v", "q").cogroup(queries.groupBy("list", "v", "q"))
        .applyInArrow(_searcher(longest, count), schema)
    )
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )
