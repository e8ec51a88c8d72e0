"""Order-dependent jobs against plain sequential replays written in Python.

Each model walks the input one row at a time in the documented order, with
dictionaries for state. The Spark jobs must give the same rows on the real
data set and on the odd one (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from chairside.operators import bookings as B
from chairside.operators import linking as K
from chairside.operators import notifications as N
from chairside.operators import owners as O
from chairside.sources.tables import conform_bookings, read_table

ACTIVE = {"pending", "confirmed"}


def records(df: pd.DataFrame) -> list[dict]:
    return df.astype(object).where(pd.notna(df), None).to_dict("records")


def pdf(spark, d, name):
    return read_table(spark, d, name).toPandas()


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in records(df.toPandas() if hasattr(df, "toPandas") else df)}


def midnight(ts):
    return ts.replace(hour=0, minute=0, second=0, microsecond=0)


def admit_model(commands: pd.DataFrame, bookings: pd.DataFrame) -> set:
    starts: dict[str, list] = {}
    held = set()
    for b in records(bookings):
        if b["status"] in ACTIVE:
            held.add((b["barber_id"], b["start_time"]))
            if b["client_id"] is not None:
                starts.setdefault(b["client_id"], []).append(b["start_time"])
    out = set()
    reqs = commands[commands.action == "book"].sort_values(["ts", "seq"])
    for r in records(reqs):
        a, c, br, st = r["actor_id"], r["client_id"], r["barber_id"], r["start_time"]
        if a is None or (c is not None and c != a) or (c is None and br != a):
            o = "unauthorised"
        elif br is None or st is None:
            o = "invalid"
        elif c is not None and any(s >= midnight(r["ts"]) for s in starts.get(c, [])):
            o = "client_active"
        elif (br, st) in held:
            o = "slot_taken"
        else:
            o = "accepted"
            held.add((br, st))
            if c is not None:
                starts.setdefault(c, []).append(st)
        out.add((r["seq"], o))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_admit_bookings_matches_replay(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    cmds = read_table(spark, d, "commands")
    bks = conform_bookings(read_table(spark, d, "bookings"))
    got = as_set(B.admit_bookings(cmds, bks), ["seq", "outcome"])
    want = admit_model(cmds.toPandas(), bks.toPandas())
    assert got == want


def owner_model(commands, barbers, owners):
    owner = {b["id"]: b["owner_id"] for b in records(barbers)}
    start = dict(owner)
    codes = {}
    for b in records(barbers):
        if b["owner_link_code"] is not None:
            codes[b["owner_link_code"]] = min(codes.get(b["owner_link_code"], b["id"]), b["id"])
    own = {o["id"] for o in records(owners)}
    links, unlinks = set(), set()
    cmds = commands[commands.action.isin(["link_owner", "unlink_owner"])].sort_values(["ts", "seq"])
    for c in records(cmds):
        a = c["actor_id"]
        ok = a is not None and a in own
        if c["action"] == "link_owner":
            b = codes.get(c["code"].strip(" ").upper()) if c["code"] is not None else None
            if not ok:
                o = "unauthorised"
            elif b is None:
                o = "not_found"
            elif owner.get(b) is not None and owner[b] != a:
                o = "already_linked"
            else:
                owner[b] = a
                o = "ok"
            links.add((c["seq"], b, o))
        else:
            b = c["barber_id"]
            cleared = ok and b in owner and owner[b] is not None and owner[b] == a
            if cleared:
                owner[b] = None
            unlinks.add((c["seq"], b, cleared, "ok" if ok else "unauthorised"))
    roster = {(b, o, o != start[b]) for b, o in owner.items()}
    return links, unlinks, roster


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_owner_links_match_replay(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    cmds, barbers, owners = (read_table(spark, d, t) for t in ["commands", "barbers", "owners"])
    links, unlinks, roster = owner_model(cmds.toPandas(), barbers.toPandas(), owners.toPandas())
    assert as_set(O.link_owners(cmds, barbers, owners), ["seq", "barber_id", "outcome"]) == links
    assert as_set(O.unlink_owners(cmds, barbers, owners), ["seq", "barber_id", "cleared", "outcome"]) == unlinks
    if which == "sf":
        assert as_set(O.owner_roster(cmds, barbers, owners), ["barber_id", "owner_id", "changed"]) == roster


def marks_model(commands, bookings):
    state = {b["id"]: dict(b) for b in records(bookings)}
    out = set()
    cmds = commands[commands.action.isin(["complete", "no_show"])].sort_values(["ts", "seq"])
    for c in records(cmds):
        b = state.get(c["booking_id"])
        if b is None:
            o = "not_found"
        elif c["actor_id"] is None or c["actor_id"] != b["barber_id"]:
            o = "not_your_booking"
        elif b["status"] != "confirmed":
            o = "not_confirmed"
        elif b["start_time"] > c["ts"]:
            o = "too_early"
        else:
            o = "ok"
            b["status"] = "completed" if c["action"] == "complete" else "no_show"
        out.add((c["seq"], o))
    return out


def test_barber_marks_match_replay(spark, sf_dir):
    cmds = read_table(spark, sf_dir, "commands")
    bks = conform_bookings(read_table(spark, sf_dir, "bookings"))
    got = as_set(B.settle_barber_marks(cmds, bks), ["seq", "outcome"])
    assert got == marks_model(cmds.toPandas(), bks.toPandas())


def settle_model(verified: pd.DataFrame, bookings: pd.DataFrame) -> set:
    deps = {b["id"]: b["deposit_amount"] for b in records(bookings)}
    paid = set()
    out = set()
    for r in records(verified.sort_values(["received_at", "seq"])):
        m, act = r["merchant_trans_id"], r["action"]
        if not r["parsed"]:
            code = -6
        elif not r["valid"]:
            code = -1
        elif m not in deps:
            code = -6
        elif math.floor(float(deps[m] or 0) * 100 + 0.5) != math.floor(r["amount"] * 100 + 0.5):
            code = -2
        elif act in ("0", "1") and m in paid:
            code = -4
        elif act == "1" and r["error"] is not None and r["error"] < 0:
            code = -9
        elif act in ("0", "1"):
            code = 0
            if act == "1":
                paid.add(m)
        else:
            code = -3
        out.add((r["seq"], code))
    return out


def test_upsert_subscriptions_match_replay(spark, sf_dir):
    cmds = read_table(spark, sf_dir, "commands")
    table: dict[str, tuple] = {}
    for c in records(cmds.toPandas().query("action == 'subscribe'").sort_values(["ts", "seq"])):
        if c["actor_id"] is None or c["endpoint"] is None:
            continue
        held = table.get(c["endpoint"])
        if held is not None and held[0] != c["actor_id"]:
            continue
        ua = c["user_agent"][:300] if c["user_agent"] is not None else None
        table[c["endpoint"]] = (c["actor_id"], c["p256dh"], c["auth_key"], ua, c["ts"])
    want = {(e, *v) for e, v in table.items()}
    got = as_set(
        N.upsert_subscriptions(cmds), ["endpoint", "user_id", "p256dh", "auth_key", "user_agent", "updated_at"]
    )
    assert got == want


def chat_model(updates_parsed: pd.DataFrame, commands: pd.DataFrame, barbers, clients):
    """Replay link-code requests and first copies of updates in time order."""
    codes = commands[
        (commands.action == "link_code")
        & commands.actor_id.notna()
        & commands.role.isin(["client", "barber"])
        & commands.code.notna()
    ]
    events = [(c["ts"], 0, c["seq"], "code", c) for c in records(codes)]
    firsts = updates_parsed[updates_parsed.update_id.notna()].sort_values("seq").drop_duplicates("update_id")
    events += [(u["received_at"], 1, u["seq"], "update", u) for u in records(firsts)]
    events.sort(key=lambda e: (e[0], e[1], e[2]))
    exists = {("barber", b) for b in barbers.id} | {("client", c) for c in clients.id}
    current: dict[str, tuple] = {}
    used = set()
    chat_of: dict[tuple, int] = {}
    holder: dict[int, tuple] = {}
    named: dict[tuple, tuple] = {}
    links = []
    for _, _, _, kind, e in events:
        if kind == "code":
            current[e["actor_id"]] = (e["code"], "barber" if e["role"] == "barber" else "client")
            continue
        if e["kind"] == "start":
            who = [u for u, (code, _) in current.items() if code == e["code"] and code not in used]
            if who:
                u = who[0]
                role = current[u][1]
                used.add(e["code"])
                old = holder.pop(e["chat_id"], None)
                if old is not None:
                    chat_of.pop(old, None)
                prev_chat = chat_of.get((role, u))
                if prev_chat is not None:
                    holder.pop(prev_chat, None)
                chat_of[(role, u)] = e["chat_id"]
                holder[e["chat_id"]] = (role, u)
                links.append((e["seq"], e["chat_id"], role, u))
        elif e["kind"] == "name_reply":
            name = unicode_trim(e["text"])[:60]
            h = holder.get(e["chat_id"])
            if name and h is not None and h in exists and h not in named:
                named[h] = (name, e["seq"])
    last_chat = {}
    last_prof = {}
    for seq, chat, role, u in links:
        last_chat[chat] = seq
        last_prof[(role, u)] = seq
    active = {
        seq for seq, chat, role, u in links
        if (role, u) in exists and last_chat[chat] == seq and last_prof[(role, u)] == seq
    }
    return {(s, "linked", u, r, s in active) for s, _, r, u in links}, {
        (r, u, n, s) for (r, u), (n, s) in named.items()
    }


def unicode_trim(text: str) -> str:
    """Python's own whitespace strip, plus the byte-order mark."""
    return text.strip().strip("\ufeff").strip()


def test_chat_linking_matches_replay(spark, sf_dir):
    ups = read_table(spark, sf_dir, "chat_updates")
    cmds, barbers, clients = (read_table(spark, sf_dir, t) for t in ["commands", "barbers", "client_profiles"])
    parsed = K.parse_chat_updates(ups).toPandas()
    want_links, want_names = chat_model(parsed, cmds.toPandas(), barbers.toPandas(), clients.toPandas())
    out = K.link_chat_outcomes(ups, cmds, barbers, clients)
    got_links = as_set(out.filter("outcome = 'linked'"), ["seq", "outcome", "user_id", "role", "active_at_end"])
    assert got_links == want_links
    got_names = as_set(K.capture_display_names(ups, cmds, barbers, clients), ["role", "user_id", "display_name", "seq"])
    assert got_names == want_names


def test_upcoming_reminders_match_tick_loop(spark, sf_dir):
    bks = conform_bookings(read_table(spark, sf_dir, "bookings"))
    day = dt.datetime(2026, 2, 15)
    got = as_set(N.upcoming_due(bks, day, day + dt.timedelta(minutes=1430)), ["tick", "id"])
    flagged = set()
    want = set()
    rows = [b for b in records(bks.toPandas()) if b["status"] == "confirmed" and not b["reminded_3h"]]
    for i in range(144):
        t = day + dt.timedelta(minutes=10 * i)
        for b in rows:
            lo, hi = t + dt.timedelta(minutes=165), t + dt.timedelta(minutes=180)
            if b["id"] not in flagged and lo <= b["start_time"] <= hi:
                flagged.add(b["id"])
                want.add((t, b["id"]))
    assert got == want


def test_admission_same_with_chunked_running_maxima(spark, sf_dir):
    cmds = read_table(spark, sf_dir, "commands")
    bks = conform_bookings(read_table(spark, sf_dir, "bookings"))
    plain = as_set(B.admit_bookings(cmds, bks), ["seq", "outcome"])
    chunked = as_set(B.admit_bookings(cmds, bks, hot_key_rows=0), ["seq", "outcome"])
    assert plain == chunked
