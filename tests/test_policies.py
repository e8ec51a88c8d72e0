"""Write rules, profile guards, object access, waitlist admission, proofs.

Every row below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import random

from chairside.operators import notifications as N
from chairside.operators import policies as Pol
from chairside.sources import schemas

T = dt.datetime


def test_write_rules(spark):
    w = spark.createDataFrame(
        [
            (1, "insert", "u1", False, "u1", None, None, None, None),
            (2, "insert", "u1", False, "u2", None, None, None, None),
            (3, "update", "adm", True, "u2", None, None, None, None),
            (4, "delete", "u1", False, "u1", None, None, None, None),
        ],
        "seq long, op string, actor_id string, is_admin boolean, row_id string, barber_id string, "
        "client_id string, user_id string, client_active boolean",
    )
    got = {r.seq: r.allowed for r in Pol.authorize_writes("barbers", w).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}
    b = spark.createDataFrame(
        [
            (1, "insert", "c1", False, None, "b1", "c1", None, False),
            (2, "insert", "c1", False, None, "b1", "c1", None, True),
            (3, "insert", "b1", False, None, "b1", None, None, None),
            (4, "insert", "b2", False, None, "b1", None, None, None),
            (5, "update", "b1", False, None, "b1", "c1", None, None),
        ],
        w.schema,
    )
    got = {r.seq: r.allowed for r in Pol.authorize_writes("bookings", b).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_profile_guard_keeps_flags_and_allows_clearing(spark):
    barbers = spark.createDataFrame([("b", False, False), ("v", True, True)], "id string, is_approved boolean, is_location_verified boolean")
    updates = spark.createDataFrame(
        [
            (1, T(2026, 1, 1, 1), "b", False, True, True),
            (2, T(2026, 1, 1, 2), "b", True, None, True),
            (3, T(2026, 1, 1, 3), "b", False, None, True),
            (4, T(2026, 1, 1, 1), "v", False, None, False),
        ],
        "seq long, ts timestamp, barber_id string, actor_is_admin boolean, is_approved boolean, is_location_verified boolean",
    )
    got = {r.seq: (r.is_approved, r.is_location_verified) for r in Pol.guard_profile_updates(barbers, updates).collect()}
    assert got == {1: (False, False), 2: (False, True), 3: (False, True), 4: (True, False)}


def test_pin_move_clears_verification(spark):
    barbers = spark.createDataFrame(
        [("a", 41.0, 69.0, True), ("b", 41.0, 69.0, True)], "id string, latitude double, longitude double, is_location_verified boolean"
    )
    moves = spark.createDataFrame(
        [("a", T(2026, 1, 1), 1, 41.5, 69.0), ("b", T(2026, 1, 1), 2, 41.0, 69.0)],
        "barber_id string, ts timestamp, seq long, latitude double, longitude double",
    )
    got = {r.barber_id: (r.is_location_verified, r.moved) for r in Pol.map_pin_moves(barbers, moves).collect()}
    assert got == {"a": (False, True), "b": (True, False)}


def test_object_access(spark):
    bookings = spark.createDataFrame(
        [("bk", "barber1", "client1/proof.jpg")], "id string, barber_id string, deposit_proof_path string"
    )
    req = spark.createDataFrame(
        [
            (1, "barber-media", "barber1/avatar.jpg", None, False, "read"),
            (2, "barber-media", "barber1/avatar.jpg", "barber2", False, "update"),
            (3, "barber-media", "barber1/avatar.jpg", "barber1", False, "delete"),
            (4, "payment-proofs", "barber1/p.png", "barber1", False, "insert"),
            (5, "payment-proofs", "barber1/p.png", "adm", True, "read"),
            (6, "payment-proofs", "barber1/p.png", "adm", True, "delete"),
            (7, "deposit-proofs", "client1/proof.jpg", "barber1", False, "read"),
            (8, "deposit-proofs", "client1/proof.jpg", "barber2", False, "read"),
            (9, "deposit-proofs", "client1/proof.jpg", "client1", False, "insert"),
            (10, "deposit-proofs", "noslash.jpg", "noslash.jpg", False, "read"),
        ],
        "request_id long, bucket_id string, name string, actor_id string, is_admin boolean, op string",
    )
    got = {r.request_id: r.allowed for r in Pol.authorize_objects(req, bookings).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: True, 6: False, 7: True, 8: False, 9: True, 10: False}


def admission_model(rows):
    taken_a, taken_b, out = set(), set(), {}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        rid, a, b = r[0], r[1], r[2]
        if (a is not None and a in taken_a) or (b is not None and b in taken_b):
            out[rid] = False
            continue
        out[rid] = True
        if a is not None:
            taken_a.add(a)
        if b is not None:
            taken_b.add(b)
    return out


def test_two_key_admission_matches_model(spark):
    rng = random.Random(7)
    rows = [
        (f"r{i:03d}", rng.choice([None, "p1", "p2", "p3", "p4", "p5"]), rng.choice([None, "k1", "k2", "k3"]),
         T(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(50)))
        for i in range(120)
    ]
    df = spark.createDataFrame(rows, "id string, a string, b string, created_at timestamp")
    got = {r.id: r.admitted for r in Pol.admit_first_per_two_keys(df, "a", "b", ["created_at", "id"]).collect()}
    assert got == admission_model(rows)


def test_two_keys_with_a_frequent_key_repeats_and_nulls(spark):
    """Most rows share one phone, some rows come twice, and some have no time, phone or contact."""
    r = random.Random(4)
    rows = [
        (k, r.choice(["same", "same", "same", f"p{r.randrange(40)}", None]), r.choice([f"c{r.randrange(60)}", None]), r.choice([None, 1, 2, 3]))
        for k in range(300)
    ]
    rows += rows[:50]
    held, admitted = set(), []
    for k, a, b, _ in sorted(rows, key=lambda x: (x[3] is not None, x[3] or 0, x[0])):
        keys = {("a", a)} - {("a", None)} | {("b", b)} - {("b", None)}
        if not keys & held:
            held |= keys
            admitted.append(k)
    df = spark.createDataFrame(rows, "id int, a string, b string, at int")
    got = Pol.admit_first_per_two_keys(df, "a", "b", ["at", "id"])
    assert got.count() == len(rows)
    assert sorted(x.id for x in got.filter("admitted").collect()) == sorted(admitted)
    assert Pol.admit_first_per_two_keys(df.limit(0), "a", "b", ["at", "id"]).count() == 0


def test_waitlist_fill_and_admit(spark):
    rows = [
        ("w1", None, "+1", "A@x", "barber", T(2026, 1, 1, 1)),
        ("w2", "B", "+1", "b@x", "barber", T(2026, 1, 1, 2)),
        ("w3", "C", None, "a@X", "barber", T(2026, 1, 1, 3)),
        ("w4", "D", "+2", "a@x", "client", T(2026, 1, 1, 4)),
    ]
    df = spark.createDataFrame(rows, "id string, full_name string, phone string, contact string, role string, created_at timestamp")
    got = {r.id: (r.full_name, r.phone, r.admitted) for r in Pol.clean_waitlist(df).collect()}
    assert got == {"w1": ("—", "+1", True), "w2": ("B", "+1", False), "w3": ("C", "unknown-w3", False), "w4": ("D", "+2", True)}


def test_proofs_against_accrued_commission(spark):
    bk = spark.createDataFrame(
        [
            ("k1", "b", "completed", T(2026, 1, 1), 100),
            ("k2", "b", "completed", T(2026, 1, 5), 200),
            ("k3", "b", "completed", T(2026, 1, 9), 400),
            ("k4", "b", "cancelled", T(2026, 1, 9), 999),
        ],
        "id string, barber_id string, status string, completed_at timestamp, commission_amount int",
    )
    barbers = spark.createDataFrame([("b", None)], "id string, last_settled_at timestamp")
    proofs = spark.createDataFrame(
        [
            ("p1", "b", decimal.Decimal("300.00"), "approved", T(2026, 1, 6)),
            ("p2", "b", decimal.Decimal("100.00"), "rejected", T(2026, 1, 10)),
            ("p3", "b", decimal.Decimal("400.00"), "pending", T(2026, 1, 11)),
        ],
        "id string, barber_id string, amount decimal(18,2), status string, created_at timestamp",
    )
    got = {r.proof_id: (r.accrued, r.matches, r.since) for r in Pol.settle_proofs(proofs, bk, barbers).collect()}
    assert got == {"p1": (300, True, None), "p2": (400, False, T(2026, 1, 6)), "p3": (400, True, T(2026, 1, 6))}


def test_receipts_prune_gone_devices(spark):
    receipts = spark.createDataFrame(
        [("n1", "e1", 201), ("n1", "e2", 404), ("n1", "e3", 410), ("n1", "e4", 500)],
        "notification_id string, endpoint string, http_status int",
    )
    subs = spark.createDataFrame([(e, "u") for e in ["e1", "e2", "e3", "e4"]], "endpoint string, user_id string")
    counts, kept = N.prune_subscriptions(receipts, subs)
    c = counts.first()
    assert (c.sent, c.pruned) == (1, 2)
    assert sorted(r.endpoint for r in kept.collect()) == ["e1", "e4"]
    assert schemas.NOTIFICATION_TYPES[0] == "booking_inquiry"


def test_visible_rows_classes_and_personal_rules(spark, sf_dir):
    from chairside.operators.access import visible_rows
    from chairside.sources.tables import read_table

    barbers = read_table(spark, sf_dir, "barbers")
    principals = read_table(spark, sf_dir, "signups").selectExpr("id as user_id", "false as is_admin")
    got = visible_rows("barbers", barbers, principals)
    rules = {r.rule for r in got.collect()}
    assert {"public_if_listed", "self", "admin"} <= rules
    listed = barbers.filter("is_published and is_approved").count()
    assert got.filter("rule = 'public_if_listed' and user_id is null").count() == listed
    assert got.filter("rule = 'admin'").count() == barbers.select("id").distinct().count()
    own = got.filter("rule = 'owner'").collect()
    linked = {(r.owner_id, r.id) for r in barbers.filter("owner_id is not null").collect()}
    signed = {r.user_id for r in principals.collect()}
    assert {(r.user_id, r.row_id) for r in own} == {x for x in linked if x[0] in signed}
    subs = spark.createDataFrame([("e1", "u1"), ("e2", "u2")], "id string, user_id string")
    p = spark.createDataFrame([("u1", False)], "user_id string, is_admin boolean")
    assert [(r.user_id, r.row_id) for r in visible_rows("push_subscriptions", subs, p).collect()] == [("u1", "e1")]
