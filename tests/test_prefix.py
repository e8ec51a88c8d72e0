"""The chunked running maximum equals a plain window, hot keys included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chairside.functions.prefix import prefix_max_before


def test_matches_plain_window(spark):
    rng = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(40)}"
        ts = start + dt.timedelta(minutes=rng.randrange(60 * 72))
        value = None if rng.random() < 0.2 else rng.randrange(1000)
        rows.append((i, key, ts, value))
    df = spark.createDataFrame(rows, "seq long, k string, ts timestamp, v int")
    got = prefix_max_before(df, ["k"], ["ts", "seq"], F.date_trunc("hour", "ts"), {"m": F.col("v")})
    w = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(map(tuple, got.select("seq", "m").collect())) == sorted(map(tuple, want.select("seq", "m").collect()))


def test_count_matches_row_number(spark):
    from chairside.functions.prefix import prefix_count_before

    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1)
    rows = [(i, "hot" if rng.random() < 0.5 else f"k{rng.randrange(9)}",
             None if rng.random() < 0.1 else start + dt.timedelta(hours=rng.randrange(24 * 20)))
            for i in range(1500)]
    df = spark.createDataFrame(rows, "seq long, k string, ts timestamp")
    order = [F.col("ts").asc_nulls_last(), F.col("seq").asc()]
    chunk = F.coalesce(F.date_trunc("day", "ts"), F.lit("9999-12-31").cast("timestamp"))
    got = prefix_count_before(df, ["k"], order, chunk, "n").select("seq", "n")
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("seq", (F.row_number().over(w) - 1).cast("long").alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
