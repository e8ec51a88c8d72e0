"""Exact medians per group that no single task has to sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, group: str, value: str, step: int) -> DataFrame:
    """The median of a whole-number column per group: ``group`` and ``median``, the mean of the middle two for an even count.

    Equal values are counted before any shuffle. Values are then counted per ``step``, which tells in which steps the
    middle ranks lie, and only the values of these steps are put in order. A group with most of all rows is
    therefore spread over as many tasks as it has steps. Null values and groups without any value don't count.
    """
    counted = rows.filter(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).alias("v")).agg(F.count("*").alias("n"))
    counted = counted.withColumn("step", F.floor(F.col("v") / step))
    along = Window.partitionBy("g").orderBy("step")
    steps = (
        counted.groupBy("g", "step").agg(F.sum("n").alias("size"))
        .withColumn("before", F.sum("size").over(along) - F.col("size"))
        .withColumn("total", F.sum("size").over(Window.partitionBy("g")))
        .select("g", "step", "before", "size", F.expr("(total - 1) div 2").alias("low"), F.expr("total div 2").alias("high"))
    )

    def holds(rank: str, size: str) -> Column:
        return (F.col("before") <= F.col(rank)) & (F.col(rank) < F.col("before") + F.col(size))

    inside = Window.partitionBy("g", "step").orderBy("v")
    middle = (
        counted.join(steps.filter(holds("low", "size") | holds("high", "size")), ["g", "step"])
        .withColumn("before", F.col("before") + F.sum("n").over(inside) - F.col("n"))
        .filter(holds("low", "n") | holds("high", "n"))
    )
    return middle.groupBy(F.col("g").alias(group)).agg(((F.min("v") + F.max("v")) / 2).alias("median"))
