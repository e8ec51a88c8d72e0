"""Streaming jobs: equal to the batch jobs, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from chairside.operators import linking as K
from chairside.operators import notifications as N
from chairside.sources.tables import load_bookings, read_table
from chairside.streaming import jobs as S
from chairside.streaming.booking_state import KEPT_WRITES, kept_writes, messages_of_writes, replay_writes

SECRET = "demo-sign-secret-41"


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def split_copy(spark, data_dir: str, name: str, parts: int) -> str:
    """Copy a table into ``parts`` files written one after another, in seq order."""
    out = tempfile.mkdtemp(prefix=f"split-{name}-")
    df = read_table(spark, data_dir, name)
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(f"{out}/{name}")
    return out


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="streams-")


def test_review_stream_equals_batch(spark, sf_dir, scratch):
    start = dt.datetime(2026, 2, 14)
    end = start + dt.timedelta(days=1)
    out = f"{scratch}/reviews"
    cols = ["review_id", "recipient_id", "chat_id", "barber_name", "rating", "comment_html"]
    got = rows(S.stream_review_broadcast(spark, sf_dir, out, start, end), cols)
    tables = [read_table(spark, sf_dir, t) for t in ["reviews", "barbers", "client_profiles"]]
    assert got == rows(N.review_broadcast(*tables, start, end), cols)
    assert rows(S.stream_review_broadcast(spark, sf_dir, out, start, end), cols) == got


def test_chat_stream_equals_batch(spark, sf_dir, scratch):
    got = S.stream_chat_updates(spark, sf_dir, f"{scratch}/chat")
    ins = [read_table(spark, sf_dir, t) for t in ["chat_updates", "commands", "barbers", "client_profiles"]]
    links = K.link_chat_outcomes(*ins)
    names = K.capture_display_names(*ins)
    g = {r.seq: r.outcome for r in got.collect()}
    for r in links.collect():
        assert g[r.seq] == r.outcome
    for r in names.collect():
        assert g[r.seq] == "named"
    assert got.select("update_id").distinct().count() == got.count()


def test_reminder_ticks_in_one_or_many_batches(spark, sf_dir, scratch):
    day = dt.date(2026, 2, 15)
    ticks = S.write_ticks(spark, f"{scratch}/ticks", day)
    cols = ["tick", "kind", "booking_id", "recipient_id", "recipient_role"]
    one = rows(S.stream_reminders(spark, sf_dir, f"{scratch}/rem-one", ticks), cols)
    many = rows(S.stream_reminders(spark, sf_dir, f"{scratch}/rem-many", ticks, files_per_batch=5), cols)
    assert one == many
    bks = load_bookings(spark, sf_dir)
    barbers, clients, notes = (read_table(spark, sf_dir, t) for t in ["barbers", "client_profiles", "notifications"])
    start = dt.datetime.combine(day, dt.time(0, 0))
    upcoming = N.upcoming_reminders(bks, barbers, clients, start, start + dt.timedelta(minutes=1430))
    want = {("upcoming", r.booking_id, r.recipient_id, r.recipient_role) for r in upcoming.collect()}
    daily = N.daily_reminders(bks, clients, start + dt.timedelta(hours=4)).filter("sent")
    want |= {("daily", r.booking_id, r.client_id, "client") for r in daily.collect()}
    rebook = N.rebook_reminders(bks, barbers, notes, start + dt.timedelta(hours=9))
    want |= {("rebook", r.booking_id, r.client_id, "client") for r in rebook.collect()}
    assert {r[1:] for r in one} == want
    again = rows(S.stream_reminders(spark, sf_dir, f"{scratch}/rem-one", ticks), cols)
    assert again == one


def test_two_days_of_ticks_in_one_batch_send_no_rebook_reminder_twice(spark, sf_dir, scratch):
    days = [dt.datetime(2026, 2, 15, 9), dt.datetime(2026, 2, 16, 9)]
    ticks, cols = f"{scratch}/two-days", ["tick", "kind", "booking_id", "recipient_id", "recipient_role"]
    for day in days:
        row = spark.createDataFrame([(str(day), 9)], "tick string, hour int").selectExpr("cast(tick as timestamp) tick", "hour")
        row.coalesce(1).write.mode("append").parquet(ticks)
    one = rows(S.stream_reminders(spark, sf_dir, f"{scratch}/two-days-one", ticks), cols)
    two = rows(S.stream_reminders(spark, sf_dir, f"{scratch}/two-days-two", ticks, files_per_batch=1), cols)
    sent = [r for r in one if r[1] == "rebook"]
    assert one == two and {r[0] for r in sent} == set(days)
    assert len({r[3] for r in sent}) > 1 and len({r[2] for r in sent}) == len(sent)
    for run in ("one", "two"):
        assert spark.read.parquet(f"{scratch}/two-days-{run}/rebooks").count() == len(sent)


def test_booking_stream_keeps_totals_and_flags_over_batches_and_restarts(spark, sf_dir, scratch):
    src, out = split_copy(spark, sf_dir, "booking_versions", 3), f"{scratch}/events-split"
    read_table(spark, sf_dir, "barbers").write.parquet(f"{src}/barbers")
    S.stream_booking_events(spark, src, out, files_per_batch=1, state_partitions=4)
    S.stream_booking_events(spark, sf_dir, f"{scratch}/events-whole", state_partitions=4)
    for so_far, cols in ((S.penalty_totals_so_far, ["client_id", "penalty_points"]), (S.acknowledgements_so_far, ["booking_id", "client_id", "raised_by"])):
        split = {tuple(r) for r in so_far(spark, out).select(cols).collect()}
        assert split and split == {tuple(r) for r in so_far(spark, f"{scratch}/events-whole").select(cols).collect()}
    added = spark.read.parquet(f"{out}/penalties").groupBy("client_id").agg(F.sum("penalty_added").alias("n"))
    assert rows(added, ["client_id", "n"]) == rows(S.penalty_totals_so_far(spark, out), ["client_id", "penalty_points"])


def test_booking_writes_are_replayed_without_python(spark, sf_dir):
    writes = read_table(spark, sf_dir, "booking_versions")
    none = spark.createDataFrame([], KEPT_WRITES)
    first = replay_writes(writes.filter("seq % 3 > 0"), none)
    kept = kept_writes(first)
    # The second part holds repeats of the first, which neither count as late nor are sent again.
    second = replay_writes(writes, kept)
    assert second.join(first, "seq", "left_semi").isEmpty() and not second.isEmpty()
    assert kept.count() == first.select("id").distinct().count()
    assert "Python" not in messages_of_writes(second)._jdf.queryExecution().toString()


def test_stream_outboxes_hold_rendered_texts(spark, sf_dir, scratch):
    day = dt.date(2026, 2, 15)
    ticks = S.write_ticks(spark, f"{scratch}/ticks-outbox", day)
    out = f"{scratch}/rem-outbox"
    msgs = S.stream_reminders(spark, sf_dir, out, ticks)
    box = spark.read.parquet(f"{out}/outbox")
    chat_kinds = msgs.filter("kind in ('upcoming', 'daily')")
    assert box.count() == chat_kinds.count()
    assert box.filter("text is null or text = ''").count() == 0
    start = dt.datetime(2026, 2, 14)
    rout = f"{scratch}/rev-outbox"
    sent = S.stream_review_broadcast(spark, sf_dir, rout, start, start + dt.timedelta(days=1))
    # Reviews of later days are sent as well, but the result shows one day's.
    assert spark.read.parquet(f"{rout}/outbox").count() == spark.read.parquet(f"{rout}/messages").count() >= sent.count() > 0


def test_chat_stream_over_several_batches(spark, sf_dir, scratch):
    src = split_copy(spark, sf_dir, "chat_updates", 4)
    for t in ["commands", "barbers", "client_profiles"]:
        read_table(spark, sf_dir, t).write.parquet(f"{src}/{t}")
    many = {tuple(r) for r in S.stream_chat_updates(spark, src, f"{scratch}/chat-split", files_per_batch=1).collect()}
    one = {tuple(r) for r in S.stream_chat_updates(spark, sf_dir, f"{scratch}/chat-one").collect()}
    assert many == one


def _split_parts(spark, data_dir: str, name: str, parts: int) -> list:
    df = read_table(spark, data_dir, name)
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    return [df.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)) for i in range(parts)]
