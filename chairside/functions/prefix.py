"""Running aggregates over ordered rows that stay spread when a key is hot.

A plain window partitioned by a key sorts all of that key's rows in one
task. Here the rows of each key are cut into chunks (for example the hour of
the row's time): each chunk is first reduced to its maximum with a grouped
aggregation, a window over the small per-chunk table gives the maximum of all
earlier chunks, and only the rows of one chunk are ever sorted together. The
result equals the plain running maximum over strictly earlier rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    values: dict[str, Column],
    chunked: bool = True,
) -> DataFrame:
    """Add, per output name, the max of its value over earlier rows of the key.

    ``order`` must be a total order within a key and ``chunk`` must not
    decrease along it. Rows whose value is null do not count; a row with no
    earlier counted row gets null. With ``chunked`` false it is one plain
    window, for callers that have checked no key is large.
    """
    keys = list(keys)
    if not chunked:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        out = df
        for name, value in values.items():
            out = out.withColumn(name, F.max(value).over(w))
        return out
    staged = df.withColumn("_chunk", chunk)
    for name, value in values.items():
        staged = staged.withColumn(f"_v_{name}", value)
    per_chunk = staged.groupBy(*keys, "_chunk").agg(
        *[F.max(f"_v_{name}").alias(f"_cm_{name}") for name in values]
    )
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_chunk.select(
        *keys, "_chunk", *[F.max(f"_cm_{name}").over(w_chunks).alias(f"_eb_{name}") for name in values]
    )
    w_rows = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = staged.join(earlier, [*keys, "_chunk"], "left")
    for name in values:
        out = out.withColumn(name, F.greatest(F.max(f"_v_{name}").over(w_rows), F.col(f"_eb_{name}")))
    drop = ["_chunk"] + [f"_v_{n}" for n in values] + [f"_eb_{n}" for n in values]
    return out.drop(*drop)


def prefix_count_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, name: str) -> DataFrame:
    """Add the number of earlier rows of the same key, in ``order``.

    Same chunking as :func:`prefix_max_before`: per-chunk counts are summed
    over earlier chunks on a small table, and only one chunk's rows are ever
    sorted together. ``chunk`` must not decrease along ``order``.
    """
    keys = list(keys)
    staged = df.withColumn("_chunk", chunk)
    per_chunk = staged.groupBy(*keys, "_chunk").agg(F.count("*").alias("_n"))
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_chunk.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(w_chunks), F.lit(0)).alias("_before"))
    w_rows = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    return (
        staged.join(earlier, [*keys, "_chunk"], "left")
        .withColumn(name, (F.col("_before") + F.row_number().over(w_rows) - 1).cast("long"))
        .drop("_chunk", "_before")
    )


def prefix_sum_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, values: dict[str, Column]
) -> DataFrame:
    """Add, per output name, the sum of its value over earlier rows of the key (0 when none).

    Chunked like :func:`prefix_max_before`.
    """
    keys = list(keys)
    staged = df.withColumn("_chunk", chunk)
    for name, value in values.items():
        staged = staged.withColumn(f"_v_{name}", value)
    per_chunk = staged.groupBy(*keys, "_chunk").agg(*[F.sum(f"_v_{n}").alias(f"_cs_{n}") for n in values])
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_chunk.select(
        *keys, "_chunk", *[F.coalesce(F.sum(f"_cs_{n}").over(w_chunks), F.lit(0)).alias(f"_eb_{n}") for n in values]
    )
    w_rows = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = staged.join(earlier, [*keys, "_chunk"], "left")
    for name in values:
        out = out.withColumn(name, F.col(f"_eb_{name}") + F.coalesce(F.sum(f"_v_{name}").over(w_rows), F.lit(0)))
    return out.drop("_chunk", *[f"_v_{n}" for n in values], *[f"_eb_{n}" for n in values])
