"""Hand-built boundary cases, one small table per rule.

All ids, names and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json

from pyspark.sql import Row

from chairside.functions.expressions import local_when_text
from chairside.operators import bookings as B
from chairside.operators import notifications as N
from chairside.operators import owners as O
from chairside.sources import schemas

T = dt.datetime


def frame(spark, schema, rows):
    """Rows given as dicts; missing columns are null."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def booking(**kw):
    base = {"status": "confirmed", "client_name": "", "reminded_3h": False, "client_ack_needed": False,
            "deposit_status": "not_required"}
    base.update(kw)
    return base


def command(**kw):
    return kw


def test_commission_rounds_only_the_percentage(spark):
    bks = frame(spark, schemas.BOOKINGS, [
        booking(id="b1", barber_id="x", client_id="c1", start_time=T(2026, 1, 1)),
        booking(id="b2", barber_id="x", client_id="c1", start_time=T(2026, 1, 1)),
        booking(id="b3", barber_id="x", client_id=None, start_time=T(2026, 1, 1)),
        booking(id="b4", barber_id="x", client_id="c2", start_time=T(2026, 1, 1)),
    ])
    cmds = frame(spark, schemas.COMMANDS, [
        command(seq=1, ts=T(2026, 1, 2), actor_id="x", action="complete", booking_id="b1", price=50000),
        command(seq=2, ts=T(2026, 1, 2), actor_id="x", action="complete", booking_id="b2", price=50050),
        command(seq=3, ts=T(2026, 1, 2), actor_id="x", action="complete", booking_id="b3", price=50000),
        command(seq=4, ts=T(2026, 1, 2), actor_id="x", action="complete", booking_id="b4", price=None),
        command(seq=5, ts=T(2026, 1, 3), actor_id="x", action="complete", booking_id="b1", price=1),
    ])
    barbers = frame(spark, schemas.BARBERS, [{"id": "x", "full_name": "X", "phone": ""}])
    got = {r.seq: (r.outcome, r.commission_amount) for r in B.complete_bookings(cmds, bks, barbers).collect()}
    assert got == {1: ("ok", 2500), 2: ("ok", 2502), 3: ("ok", 0), 4: ("ok", None), 5: ("not_confirmed", None)}


def test_start_equal_to_command_time_is_allowed(spark):
    bks = frame(spark, schemas.BOOKINGS, [booking(id="b1", barber_id="x", client_id="c", start_time=T(2026, 1, 1, 10))])
    cmds = frame(spark, schemas.COMMANDS, [
        command(seq=1, ts=T(2026, 1, 1, 9), actor_id="x", action="no_show", booking_id="b1"),
        command(seq=2, ts=T(2026, 1, 1, 10), actor_id="x", action="no_show", booking_id="b1"),
        command(seq=3, ts=T(2026, 1, 1, 11), actor_id="y", action="no_show", booking_id="b1"),
    ])
    got = {r.seq: (r.outcome, r.penalty) for r in B.mark_no_shows(cmds, bks).collect()}
    assert got == {1: ("too_early", 0), 2: ("ok", 500), 3: ("not_your_booking", 0)}


def test_admission_two_keys(spark):
    day = T(2026, 3, 1, 12)
    cmds = frame(spark, schemas.COMMANDS, [
        command(seq=1, ts=T(2026, 2, 1), actor_id="c1", action="book", barber_id="b", client_id="c1", start_time=day),
        command(seq=2, ts=T(2026, 2, 1, 0, 1), actor_id="c2", action="book", barber_id="b", client_id="c2", start_time=day),
        command(seq=3, ts=T(2026, 2, 1, 0, 2), actor_id="c2", action="book", barber_id="b", client_id="c2",
                start_time=day + dt.timedelta(hours=1)),
        command(seq=4, ts=T(2026, 2, 1, 0, 3), actor_id="c1", action="book", barber_id="b", client_id="c1",
                start_time=day + dt.timedelta(hours=2)),
        command(seq=5, ts=T(2026, 2, 1, 0, 4), actor_id=None, action="book", barber_id="b", client_id=None,
                start_time=day),
    ])
    bks = frame(spark, schemas.BOOKINGS, [])
    got = {r.seq: r.outcome for r in B.admit_bookings(cmds, bks).collect()}
    assert got == {1: "accepted", 2: "slot_taken", 3: "accepted", 4: "client_active", 5: "unauthorised"}


def test_active_from_midnight(spark):
    clients = frame(spark, schemas.CLIENT_PROFILES, [{"id": "c1"}, {"id": "c2"}])
    bks = frame(spark, schemas.BOOKINGS, [
        booking(id="a", barber_id="x", client_id="c1", start_time=T(2026, 2, 15, 0, 0)),
        booking(id="b", barber_id="x", client_id="c2", start_time=T(2026, 2, 14, 23, 59, 59)),
    ])
    got = [r.client_id for r in B.active_clients(clients, bks, T(2026, 2, 15, 9)).collect()]
    assert got == ["c1"]


def test_upcoming_window_is_inclusive(spark):
    t0 = T(2026, 2, 15, 12, 0)
    bks = frame(spark, schemas.BOOKINGS, [
        booking(id=f"m{m}", barber_id="x", start_time=t0 + dt.timedelta(minutes=m)) for m in (164, 165, 180, 181)
    ])
    got = {r.id for r in N.upcoming_due(bks, t0, t0).collect()}
    assert got == {"m165", "m180"}


def test_inbox_time_is_local(spark):
    df = spark.createDataFrame([Row(t=T(2026, 1, 15, 20, 30))])
    assert df.select(local_when_text(df.t).alias("w")).first().w == "16.01 01:30"


def test_rebook_prefers_older_visit_and_respects_cutoff(spark):
    as_of = T(2026, 2, 15, 9)
    barbers = frame(spark, schemas.BARBERS, [
        {"id": "x", "full_name": "X", "phone": "", "auto_reminders_enabled": True, "auto_reminder_days": 21, "is_rejected": False}
    ])
    bks = frame(spark, schemas.BOOKINGS, [
        booking(id="old", barber_id="x", client_id="c1", status="completed", start_time=as_of, completed_at=as_of - dt.timedelta(days=30)),
        booking(id="new", barber_id="x", client_id="c1", status="completed", start_time=as_of, completed_at=as_of - dt.timedelta(days=1)),
        booking(id="c2b", barber_id="x", client_id="c2", status="completed", start_time=as_of, completed_at=as_of - dt.timedelta(days=40)),
    ])
    notes = frame(spark, schemas.NOTIFICATIONS, [
        {"id": "n1", "client_id": "c2", "type": "rebook_reminder", "related_booking_id": "c2b",
         "created_at": as_of - dt.timedelta(days=21)},
    ])
    got = [(r.client_id, r.booking_id) for r in N.rebook_reminders(bks, barbers, notes, as_of).collect()]
    assert got == [("c1", "old")]


def _signed(fields: dict, secret: str) -> dict:
    prep = "" if fields["action"] == "0" else fields["merchant_prepare_id"]
    text = f"{fields['click_trans_id']}{fields['service_id']}{secret}{fields['merchant_trans_id']}{prep}10000{fields['action']}{fields['sign_time']}"
    return {**fields, "sign_string": hashlib.md5(text.encode()).hexdigest()}


def test_owner_link_sequence(spark):
    barbers = frame(spark, schemas.BARBERS, [{"id": "b", "full_name": "B", "phone": "", "owner_link_code": "ABCD1234"}])
    owners = frame(spark, schemas.OWNERS, [{"id": "o1"}, {"id": "o2"}])
    cmds = frame(spark, schemas.COMMANDS, [
        command(seq=1, ts=T(2026, 1, 1, 1), actor_id="o1", action="link_owner", code=" abcd1234 "),
        command(seq=2, ts=T(2026, 1, 1, 2), actor_id="o2", action="link_owner", code="ABCD1234"),
        command(seq=3, ts=T(2026, 1, 1, 3), actor_id="o1", action="link_owner", code="ABCD1234"),
        command(seq=4, ts=T(2026, 1, 1, 4), actor_id="o1", action="unlink_owner", barber_id="b"),
        command(seq=5, ts=T(2026, 1, 1, 5), actor_id="o2", action="link_owner", code="ABCD1234"),
        command(seq=6, ts=T(2026, 1, 1, 6), actor_id="zz", action="link_owner", code="NOPE"),
    ])
    got = {r.seq: r.outcome for r in O.link_owners(cmds, barbers, owners).collect()}
    assert got == {1: "ok", 2: "already_linked", 3: "ok", 5: "ok", 6: "unauthorised"}
    roster = O.owner_roster(cmds, barbers, owners).collect()
    assert [(r.barber_id, r.owner_id, r.changed) for r in roster] == [("b", "o2", True)]


def test_review_fanout_same_with_and_without_broadcast(spark, sf_dir):
    from chairside.sources.tables import read_table

    reviews, barbers, clients = (read_table(spark, sf_dir, t) for t in ["reviews", "barbers", "client_profiles"])
    small = reviews.filter("created_at >= '2026-02-10'")
    wide = N.broadcast_reviews(small, barbers, clients, limit=0).collect()
    narrow = N.broadcast_reviews(small, barbers, clients).collect()
    assert sorted(map(tuple, wide)) == sorted(map(tuple, narrow))
    assert len(wide) > 0
