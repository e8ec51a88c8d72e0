"""Answers, returns after reminders, retention, readable rows and drift on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from chairside.functions.quantiles import exact_medians
from chairside.operators.access import access_audit
from chairside.operators.behaviour import client_retention, rebook_results
from chairside.sources import schemas

NOON = dt.datetime(2026, 1, 10, 12)


def table(spark, name, *rows):
    fields = schemas.TABLES[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schemas.TABLES[name])


@pytest.mark.parametrize("step", [1, 10, 10**9])
def test_medians_of_a_hot_group_and_of_single_values(spark, step):
    r = random.Random(step)
    rows = [("hot", r.choice([-5, 3, 3, 40, r.randrange(10**6)])) for _ in range(3001)] + [("one", 7), ("two", 1), ("two", 2), ("none", None)]
    found = exact_medians(spark.createDataFrame(rows, "barber_id string, took long"), "barber_id", "took", step).collect()
    hot = statistics.median(v for g, v in rows if g == "hot")
    assert dict(map(tuple, found)) == {"hot": hot, "one": 7, "two": 1.5}


def test_a_booking_is_credited_to_the_latest_earlier_reminder(spark):
    def at(hours):
        return NOON + dt.timedelta(hours=hours)

    def reminder(i, client, hours):
        return {"id": i, "client_id": client, "type": "rebook_reminder", "related_booking_id": f"old {client}", "created_at": at(hours)}

    def booking(i, client, hours, status="completed", price=10):
        return {"id": i, "barber_id": "b", "client_id": client, "created_at": at(hours), "status": status, "service_price": price}

    notes = table(
        spark, "notifications", reminder("1", "x", 0), reminder("2", "x", 24), reminder("3", "x", 24), reminder("4", "y", 0),
        {**reminder("5", "y", 1), "client_id": "x"},  # names another client's booking
    )
    bookings = table(
        spark, "bookings", booking("old x", "x", -90), booking("old y", "y", -90), booking("a", "x", 0),
        booking("b", "x", 12, price=None), booking("c", "x", 24, "pending"), booking("d", "x", 30), booking("e", "x", 60),
        booking("f", "y", 5, "cancelled"),
    )
    # at the moment of a reminder the one before it still counts, and of two at once the one with the larger id
    assert [tuple(r) for r in rebook_results(notes, bookings).collect()] == [("b", 4, 2, 2, 4, 20, 0.375)]


def test_retention_fills_months_without_visits(spark):
    def visit(client, month, day=5, price=10):
        return {"id": f"{client}{month}{day}", "client_id": client, "status": "completed", "completed_at": dt.datetime(2026, month, day, 20), "service_price": price}

    rows = [visit("x", 1), visit("x", 4), visit("x", 4, 6, None), visit("y", 1), visit("z", 1, 31), visit(None, 3), {**visit("x", 5), "status": "pending"}]
    found = {(r.cohort.month, r.month.month): tuple(r)[2:] for r in client_retention(table(spark, "bookings", *rows)).collect()}
    # the visit at 20:00 UTC on 31 January is in February there
    assert found == {
        (1, 1): (2, 2, 2, 20), (1, 2): (2, 0, 0, 0), (1, 3): (2, 0, 0, 0), (1, 4): (2, 1, 2, 10),
        (2, 2): (1, 1, 1, 10), (2, 3): (1, 0, 0, 0), (2, 4): (1, 0, 0, 0),
    }


def test_a_row_that_two_rules_allow_counts_once(spark):
    tables = {t: table(spark, t) for t in ("client_profiles", "owners", "services", "notifications", "reviews")}
    tables["signups"] = table(spark, "signups", {"id": "a"}, {"id": "o"})
    tables["barbers"] = table(spark, "barbers", {"id": "a", "owner_id": "o", "is_published": True, "is_approved": True}, {"id": "o", "owner_id": "o"})
    booking = [{"id": "1", "barber_id": "a", "client_id": "a"}, {"id": "2", "barber_id": "a", "client_id": "o"}, {"id": "3", "barber_id": "gone", "client_id": "gone"}]
    tables["bookings"] = table(spark, "bookings", *booking)
    assert sorted(map(tuple, access_audit(tables).collect())) == [
        ("a", "barbers", 1, 0), ("a", "bookings", 0, 2), ("anonymous", "barbers", 1, 0), ("o", "barbers", 1, 1), ("o", "bookings", 0, 2),
    ]
