"""How barbers and clients behave: answers to requests, returns after reminders, and loyalty over months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.expressions import local_time
from chairside.functions.quantiles import exact_medians

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE


def _micros(later: str, earlier: str) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def barber_answers(changes: DataFrame) -> DataFrame:
    """How each barber answers booking requests, from change records.

    A request is a booking inserted as pending. It ends when it is deleted or leaves that status; a client who
    cancels withdraws it, anyone else declines it. Returns per barber ``requests``, ``confirmed``, ``declined``,
    ``withdrawn``, ``open`` (not ended) and ``median_minutes``, the exact median time to confirm or decline.
    """
    ends = (F.col("write_rank") > 1) & ((F.col("op") == "delete") | (F.col("status") != "pending"))
    row = F.struct("op", "status", "cancelled_by", "written_at", "barber_id")
    asked = (
        changes.groupBy("booking_id")
        .agg(F.min_by(row, "write_rank").alias("asked"), F.min_by(F.when(ends, row), F.when(ends, F.col("write_rank"))).alias("end"))
        .filter("asked.op = 'insert' and asked.status = 'pending'")
        .select(
            "asked.barber_id",
            F.expr(
                "case when end is null then 'open' when end.op = 'delete' then 'other' when end.status = 'confirmed' then 'confirmed' "
                "when end.status <> 'cancelled' then 'other' when end.cancelled_by = 'client' then 'withdrawn' else 'declined' end"
            ).alias("answer"),
            _micros("end.written_at", "asked.written_at").alias("took"),
        )
    )
    counts = asked.groupBy("barber_id").agg(
        F.count("*").alias("requests"),
        *(F.count_if(F.col("answer") == x).alias(x) for x in ("confirmed", "declined", "withdrawn", "open")),
    )
    medians = exact_medians(asked.filter("answer in ('confirmed', 'declined')"), "barber_id", "took", MINUTE)
    return counts.join(medians, "barber_id", "left").withColumn("median_minutes", F.col("median") / MINUTE).drop("median")


def rebook_results(notifications: DataFrame, bookings: DataFrame) -> DataFrame:
    """Whether rebooking reminders bring clients back, per barber.

    A reminder belongs to the barber of the booking that it names, if that is its client's. Every later booking that
    isn't cancelled is credited to the latest reminder that its client had from its barber before it was made.
    Returns ``reminders``, ``clients`` (distinct ones reminded), ``returned`` (reminders with a booking), ``rebooked``
    (bookings credited), ``revenue`` (of completed ones) and ``median_days`` to a reminder's first booking.
    """
    named = bookings.select(F.col("id").alias("related_booking_id"), "client_id", "barber_id").distinct()
    reminders = (
        notifications.filter("type = 'rebook_reminder' and created_at is not null").drop("barber_id")
        .join(named, ["related_booking_id", "client_id"])
        .select("barber_id", "client_id", F.struct(F.col("created_at").alias("at"), "id").alias("reminder"))
    )
    made = bookings.filter("status <> 'cancelled' and created_at is not null and client_id is not null").select(
        "barber_id", "client_id", F.col("created_at").alias("made"),
        F.when(F.col("status") == "completed", F.coalesce("service_price", F.lit(0))).otherwise(0).cast("long").alias("paid"),
    )
    # both logs of a client and barber in one order; a reminder doesn't count for bookings of the same moment
    order = Window.partitionBy("barber_id", "client_id").orderBy(
        F.coalesce("made", "reminder.at"), F.col("reminder").isNotNull(), "reminder.id"
    )
    credited = (
        reminders.unionByName(made, allowMissingColumns=True)
        .withColumn("of", F.last("reminder", ignorenulls=True).over(order))
        .filter("of is not null")
    )
    each = credited.groupBy("barber_id", "client_id", "of").agg(
        F.count("made").alias("rebooked"), F.sum("paid").alias("paid"), F.min("made").alias("first"), F.count("reminder").alias("copies")
    )
    each = each.withColumn("took", _micros("first", "of.at"))
    totals = each.groupBy("barber_id", "client_id").agg(
        F.sum("copies").alias("reminders"), F.count("first").alias("returned"), F.sum("rebooked").alias("rebooked"), F.sum("paid").alias("paid")
    ).groupBy("barber_id").agg(
        F.sum("reminders").alias("reminders"), F.count("*").alias("clients"), F.sum("returned").alias("returned"),
        F.sum("rebooked").alias("rebooked"), F.coalesce(F.sum("paid"), F.lit(0)).alias("revenue"),
    )
    return totals.join(exact_medians(each, "barber_id", "took", DAY // 24), "barber_id", "left").withColumn(
        "median_days", F.col("median") / DAY
    ).drop("median")


def client_retention(bookings: DataFrame) -> DataFrame:
    """Clients by the local month of their first visit, and what they did in each month since.

    A visit is a completed booking of a client with a completion time. Returns a row for each ``cohort`` and each
    ``month`` up to the latest with any visit: ``clients`` (the cohort's size), ``active``, ``visits`` and ``revenue``.
    """
    month = F.trunc(local_time(F.col("completed_at")).cast("date"), "month")
    monthly = (
        bookings.filter("status = 'completed' and client_id is not null and completed_at is not null")
        .groupBy("client_id", month.alias("month"))
        .agg(F.count("*").alias("visits"), F.sum(F.coalesce("service_price", F.lit(0)).cast("long")).alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("client_id")))
    )
    seen = monthly.groupBy("cohort", "month").agg(
        F.count("*").alias("active"), F.sum("visits").alias("visits"), F.sum("revenue").alias("revenue")
    )
    # a row per cohort and month from here on, so single windows over all of them stay small
    cohorts = seen.filter("cohort = month").select("cohort", F.col("active").alias("clients"))
    grid = cohorts.crossJoin(seen.agg(F.max("month").alias("last"))).withColumn(
        "month", F.explode(F.expr("sequence(cohort, last, interval 1 month)"))
    )
    return grid.join(seen, ["cohort", "month"], "left").select(
        "cohort", "month", "clients", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active", "visits", "revenue"))
    )
