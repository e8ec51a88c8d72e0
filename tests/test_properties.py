"""Generated inputs, nulls and ties included, against the sequential replays.

The ids and times are made up by the generators.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chairside.operators import bookings as B
from chairside.operators import owners as O
from chairside.sources import schemas
from tests.test_replays import admit_model, owner_model

T0 = dt.datetime(2026, 3, 1)
people = st.sampled_from(["c1", "c2", "c3", None])
barbers_ = st.sampled_from(["b1", "b2", None])
starts = st.sampled_from([T0 + dt.timedelta(hours=h) for h in (0, 1, 24, 48)] + [None])
offsets = st.integers(min_value=0, max_value=72)


def command_frame(spark, rows):
    names = [f.name for f in schemas.COMMANDS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.COMMANDS)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(people, people, barbers_, starts, offsets), min_size=1, max_size=14))
def test_admission_matches_replay(spark, reqs):
    rows = []
    for i, (actor, client, barber, start, hours) in enumerate(reqs):
        walk_in = client is None
        rows.append({
            "seq": i, "ts": T0 - dt.timedelta(days=3) + dt.timedelta(hours=hours), "action": "book",
            "actor_id": barber if walk_in and actor is None else actor, "client_id": client,
            "barber_id": barber, "start_time": start,
        })
    cmds = command_frame(spark, rows)
    bks = spark.createDataFrame(
        [("x1", "b1", "c3", "", T0, "confirmed", False, False, "not_required")],
        "id string, barber_id string, client_id string, client_name string, start_time timestamp, status string, "
        "reminded_3h boolean, client_ack_needed boolean, deposit_status string",
    )
    got = {(r.seq, r.outcome) for r in B.admit_bookings(cmds, bks).collect()}
    assert got == admit_model(pd.DataFrame(rows).reindex(columns=[f.name for f in schemas.COMMANDS.fields]), bks.toPandas())


owners_ = st.sampled_from(["o1", "o2", "zz", None])
codes = st.sampled_from(["AAAA0001", " aaaa0001 ", "BBBB0002", "NOPE", None])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.booleans(), owners_, codes, st.sampled_from(["b1", "b2", "b9"]), offsets), max_size=14))
def test_owner_links_match_replay(spark, cmds_in):
    barbers = spark.createDataFrame(
        [("b1", "AAAA0001", None), ("b2", "BBBB0002", "o2")], "id string, owner_link_code string, owner_id string"
    )
    owners = spark.createDataFrame([("o1",), ("o2",)], "id string")
    rows = [
        {"seq": i, "ts": T0 + dt.timedelta(minutes=m), "action": "link_owner" if is_link else "unlink_owner",
         "actor_id": actor, "code": code if is_link else None, "barber_id": None if is_link else barber}
        for i, (is_link, actor, code, barber, m) in enumerate(cmds_in)
    ]
    cmds = command_frame(spark, rows) if rows else command_frame(spark, [])
    pdf = pd.DataFrame(rows).reindex(columns=[f.name for f in schemas.COMMANDS.fields])
    links, unlinks, roster = owner_model(pdf, barbers.toPandas(), owners.toPandas())
    assert {(r.seq, r.barber_id, r.outcome) for r in O.link_owners(cmds, barbers, owners).collect()} == links
    assert {
        (r.seq, r.barber_id, r.cleared, r.outcome) for r in O.unlink_owners(cmds, barbers, owners).collect()
    } == unlinks
    assert {(r.barber_id, r.owner_id, r.changed) for r in O.owner_roster(cmds, barbers, owners).collect()} == roster
