"""Write steps: applying a job's result makes a rerun of the job a no-op."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from chairside.operators import bookings as B
from chairside.operators import linking as K
from chairside.operators import notifications as N
from chairside.operators import quality as Q
from chairside.sources.tables import load_bookings, read_table

T = dt.datetime


def test_accepted_requests_hold_their_slots(spark, sf_dir):
    cmds = read_table(spark, sf_dir, "commands")
    bks = load_bookings(spark, sf_dir)
    outcomes = B.admit_bookings(cmds, bks)
    added = B.accepted_as_bookings(cmds, outcomes, read_table(spark, sf_dir, "client_profiles"),
                                   read_table(spark, sf_dir, "services"))
    n_acc = outcomes.filter("accepted").count()
    assert added.count() == n_acc and added.filter("status != 'pending'").count() == 0
    grown = bks.unionByName(added, allowMissingColumns=True)
    again = B.admit_bookings(cmds, grown)
    assert again.filter("accepted").count() == 0


def test_marks_applied_then_rejected(spark, sf_dir):
    cmds = read_table(spark, sf_dir, "commands")
    bks = load_bookings(spark, sf_dir)
    barbers = read_table(spark, sf_dir, "barbers")
    nxt = B.apply_barber_marks(bks, cmds, barbers)
    done = B.complete_bookings(cmds, bks, barbers).filter("outcome = 'ok'")
    ids = [r.booking_id for r in done.collect()]
    assert ids and nxt.filter(F.col("id").isin(ids) & (F.col("status") != "completed")).count() == 0
    assert B.settle_barber_marks(cmds, nxt).filter("outcome = 'ok'").count() == 0


def test_chat_ids_written_back(spark, sf_dir):
    ups, cmds = read_table(spark, sf_dir, "chat_updates"), read_table(spark, sf_dir, "commands")
    barbers, clients = read_table(spark, sf_dir, "barbers"), read_table(spark, sf_dir, "client_profiles")
    links = K.link_chat_outcomes(ups, cmds, barbers, clients)
    b2, c2 = K.linked_chat_ids(links, barbers, clients)
    active = {(r.role, r.user_id, r.chat_id) for r in links.filter("active_at_end").collect()}
    held = {("barber", r.id, r.telegram_chat_id) for r in b2.filter("telegram_chat_id is not null").collect()}
    held |= {("client", r.id, r.telegram_chat_id) for r in c2.filter("telegram_chat_id is not null").collect()}
    assert held == active
    chats = [c for _, _, c in held]
    assert len(chats) == len(set(chats))
    assert Q.unique_violations({"barbers": b2, "client_profiles": c2,
                                "services": read_table(spark, sf_dir, "services"),
                                "bookings": load_bookings(spark, sf_dir)}).filter(
        F.col("key_name").endswith("telegram_chat_id")).count() == 0


def test_reminder_flags_stop_repeats(spark, sf_dir):
    bks, clients = load_bookings(spark, sf_dir), read_table(spark, sf_dir, "client_profiles")
    at = T(2026, 2, 15, 4)
    assert N.daily_reminders(bks, clients, at).count() > 0
    assert N.daily_reminders(N.stamp_daily(bks, at), clients, at).count() == 0
    day = T(2026, 2, 15)
    due = N.upcoming_due(bks, day, day + dt.timedelta(minutes=1430))
    assert due.count() > 0
    flagged = N.flag_reminded(bks, due)
    assert N.upcoming_due(flagged, day, day + dt.timedelta(minutes=1430)).count() == 0
