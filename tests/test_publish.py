"""Publishing steps: inbox inserts, profile inserts, offsets, findings, write-backs."""

from __future__ import annotations

import datetime as dt
import tempfile
from chairside.operators import linking as K
from chairside.operators import owners as O
from chairside.operators import quality as Q
from chairside.plans import publish as Pub
from chairside.sources.tables import read_table

SECRET = "demo-sign-secret-41"


def test_poll_offset_kept_on_empty_batch(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="poll-") + "/state"
    ups = read_table(spark, sf_dir, "chat_updates")
    first = Pub.store_poll_offset(spark, K.new_chat_updates(ups, 0), path, 0)
    assert first > 0
    again = Pub.store_poll_offset(spark, K.new_chat_updates(ups, first), path, first)
    assert again == first
    assert spark.read.parquet(path).first().last_update_id == first


def test_findings_replace_their_date_only(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="findings-") + "/audit"
    tables = {t: read_table(spark, sf_dir, t) for t in [
        "bookings", "booking_versions", "services", "notifications", "barbers", "client_profiles", "owners",
        "signups", "reviews"]}
    f = Q.quality_findings(tables)
    Pub.write_findings(f, path, dt.date(2026, 2, 14))
    Pub.write_findings(f, path, dt.date(2026, 2, 15))
    Pub.write_findings(f, path, dt.date(2026, 2, 15))
    got = spark.read.parquet(path)
    assert got.filter("run_date = '2026-02-15'").count() == f.count()
    assert got.filter("run_date = '2026-02-14'").count() == f.count()


def test_owner_roster_written_back(spark, sf_dir):
    cmds, barbers, owners = (read_table(spark, sf_dir, t) for t in ["commands", "barbers", "owners"])
    roster = O.owner_roster(cmds, barbers, owners)
    nxt = Pub.apply_owner_roster(barbers, roster)
    want = {r.barber_id: r.owner_id for r in roster.collect()}
    assert {r.id: r.owner_id for r in nxt.collect()} == want
