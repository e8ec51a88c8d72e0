"""Hand-built rows for rules that the data sets hardly touch. All of them are made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chairside.operators import analytics, notifications
from chairside.plans.publish import inbox_rows
from chairside.sources import schemas
from chairside.sources.tables import load_bookings, read_table
from chairside.streaming import jobs

T = dt.datetime


def _table(spark, name, *rows):
    """Rows of a table from the columns that matter; the others are null."""
    kinds = {f.name: f.dataType for f in schemas.TABLES[name].fields}
    made = [tuple(r.get(c) for c in kinds) for r in rows]
    nullable = ", ".join(f"`{c}` {k.simpleString()}" for c, k in kinds.items())
    return spark.createDataFrame(made, nullable)


def test_reviews_without_a_barber_count_for_the_platform(spark):
    barbers = _table(spark, "barbers", {"id": "b", "owner_id": "o"})
    bookings = _table(spark, "bookings", {"id": "k", "barber_id": "b", "status": "completed", "service_price": 5})
    reviews = _table(spark, "reviews", {"id": "r", "rating": 5}, {"id": "s", "barber_id": "b", "rating": 2})
    rows = analytics.owner_rollup(barbers, bookings, reviews).filter("level = 'platform'").collect()
    assert [(r.bookings, r.reviews, r.mean_rating) for r in rows] == [(1, 2, 3.5)]


def test_a_null_among_working_days_is_no_working_day(spark):
    barbers = _table(spark, "barbers", {"id": "b", "work_days": ["Mon", None]})
    row = analytics.available_now(barbers, _table(spark, "bookings"), T(2026, 2, 15, 9)).first()
    assert (row.working, row.available) == (False, False)


def test_reminders_come_only_at_ticks_that_arrived(spark):
    bookings = _table(
        spark, "bookings",
        *({"id": str(h), "barber_id": "b", "status": "confirmed", "start_time": T(2026, 2, 15, h, 50)} for h in (2, 8, 14)),
    )
    ticks = spark.createDataFrame([(T(2026, 2, 15, 12),), (T(2026, 2, 15, 0),)], "tick timestamp")
    due = notifications.due_at_ticks(bookings, ticks).collect()
    assert {(r.id, r.tick) for r in due} == {("2", T(2026, 2, 15, 0)), ("14", T(2026, 2, 15, 12))}


def test_received_ticks_without_gaps_equal_a_run_of_ticks(spark, sf_dir):
    bookings, day = load_bookings(spark, sf_dir), T(2026, 2, 15)
    ticks = spark.createDataFrame([(day + dt.timedelta(minutes=10 * k),) for k in range(144)], "tick timestamp")
    want = notifications.upcoming_due(bookings, day, day + dt.timedelta(minutes=1430))
    assert {tuple(r) for r in notifications.due_at_ticks(bookings, ticks).collect()} == {tuple(r) for r in want.collect()}


def _copied(spark, sf_dir, folder, *names):
    for name in names:
        read_table(spark, sf_dir, name).write.parquet(f"{folder}/{name}.parquet")


def test_daily_reminder_is_not_repeated_when_its_tick_comes_again(spark, sf_dir, tmp_path):
    tick = spark.createDataFrame([(T(2026, 2, 15, 4), 4)], "tick timestamp, hour int").coalesce(1)
    tick.write.parquet(f"{tmp_path}/ticks")
    first = jobs.stream_reminders(spark, sf_dir, f"{tmp_path}/out", f"{tmp_path}/ticks").filter("kind = 'daily'").count()
    tick.write.mode("append").parquet(f"{tmp_path}/ticks")
    again = jobs.stream_reminders(spark, sf_dir, f"{tmp_path}/out", f"{tmp_path}/ticks").filter("kind = 'daily'").count()
    assert first == again > 0


def test_a_later_review_is_sent_once_from_the_same_checkpoint(spark, sf_dir, tmp_path):
    src = f"{tmp_path}/src"
    _copied(spark, sf_dir, src, "barbers", "client_profiles")
    day = T(2026, 2, 14)
    reviews = read_table(spark, sf_dir, "reviews").limit(1).withColumn("created_at", F.lit(day + dt.timedelta(hours=30)))
    reviews.write.parquet(f"{src}/reviews.parquet")
    for _ in range(2):
        shown = jobs.stream_review_broadcast(spark, f"file:{src}", f"{tmp_path}/out", day, day + dt.timedelta(days=1))
        assert shown.count() == 0
        sent = spark.read.parquet(f"{tmp_path}/out/messages")
        assert sent.count() == sent.select("recipient_id").distinct().count() > 0


def test_an_update_repeated_days_later_is_ignored(spark, sf_dir, tmp_path):
    src = f"{tmp_path}/src"
    _copied(spark, sf_dir, src, "commands", "barbers", "client_profiles")
    updates = read_table(spark, sf_dir, "chat_updates").limit(50).coalesce(1)
    updates.write.parquet(f"{src}/chat_updates.parquet")
    first = jobs.stream_chat_updates(spark, f"file:{src}", f"{tmp_path}/out").count()
    later = updates.withColumn("seq", F.col("seq") + 10**6).withColumn("received_at", F.expr("received_at + interval 3 days"))
    later.write.mode("append").parquet(f"{src}/chat_updates.parquet")
    assert jobs.stream_chat_updates(spark, f"file:{src}", f"{tmp_path}/out").count() == first > 0
    assert spark.read.parquet(f"{tmp_path}/out/offsets").agg(F.max("update_id")).first()[0] is not None
