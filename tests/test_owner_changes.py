"""Many owner changes of one barber, against a replay one request at a time."""

from __future__ import annotations

import datetime as dt
import random

from chairside.operators.owners import owner_changes

START = dt.datetime(2026, 1, 1)


def test_a_thousand_changes_of_one_barber_take_few_rounds(spark, monkeypatch):
    r, owner, want, events = random.Random(4), "a", [], []
    for seq in range(2600):
        kind, actor = r.choice("LU"), r.choice("ab") if owner is None or r.random() < 0.2 else owner
        at = START + dt.timedelta(minutes=40 * (seq // 2))
        events.append(("busy", at, seq, kind, actor, True))
        if kind == "L" and owner is None or kind == "U" and owner == actor:
            owner = actor if kind == "L" else None
            want.append((seq, owner))
    assert len(want) > 1000
    calls, frame = [], type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self: calls.append(1) or checkpoint(self))
    barbers = spark.createDataFrame([("busy", "a"), ("calm", None)], "id string, owner_id string")
    found = owner_changes(
        spark.createDataFrame(events, "barber_id string, ts timestamp, seq long, kind string, actor_id string, authorised boolean"), barbers
    )
    got = sorted((x.seq, x.owner_id) for x in found.filter("seq is not null").collect())
    assert got == want and found.filter("seq is null").count() == 2
    assert len(calls) <= 3 + 3 * 12
