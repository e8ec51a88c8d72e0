"""Marketplace reports: availability, owner roll-ups, commission, moderation.

Facts (bookings, reviews) are aggregated per barber first, with map-side
partial aggregation, and only the small per-barber results are joined to the
barber dimension. Joins to ``barbers`` are left to adaptive execution, which
broadcasts it only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.expressions import (
    LOCAL_ZONE,
    date_lit,
    is_blank,
    local_date,
    local_time,
    ts_lit,
    weekday_name,
)
from chairside.functions.prefix import prefix_count_before
from chairside.sources.schemas import ACTIVE_STATUSES

DEFAULT_WORK_START = 540
DEFAULT_WORK_END = 1200
DEFAULT_SLOT_MINUTES = 30
DEFAULT_BOOKING_MINUTES = 30
CHECKIN_POINTS = 10


def _hours(barbers: DataFrame) -> DataFrame:
    return barbers.select(
        F.col("id").alias("barber_id"),
        F.coalesce("work_days", F.array().cast("array<string>")).alias("work_days"),
        F.coalesce("work_start", F.lit(DEFAULT_WORK_START)).alias("ws"),
        F.coalesce("work_end", F.lit(DEFAULT_WORK_END)).alias("we"),
        F.coalesce("slot_duration_minutes", F.lit(DEFAULT_SLOT_MINUTES)).alias("slot"),
    )


def available_slots(
    barbers: DataFrame, bookings: DataFrame, from_date: dt.date, to_date: dt.date, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Free slots per barber and local date in ``[from_date, to_date]``.

    Slots start at the opening minute and every slot length after it and
    must end by closing. Bad hours (non-positive length, opening not before
    closing) give none. A slot is held by an active booking starting exactly
    then. The range of dates is bounded by the arguments, so the explode is
    bounded per barber.
    """
    h = _hours(barbers).filter((F.col("slot") > 0) & (F.col("ws") < F.col("we")))
    days = h.withColumn("slot_date", F.explode(F.sequence(date_lit(from_date), date_lit(to_date))))
    working = days.filter(F.array_contains(F.col("work_days"), weekday_name(F.col("slot_date"))))
    last_start = F.col("we") - F.col("slot")
    slots = working.filter(last_start >= F.col("ws")).withColumn(
        "minute", F.explode(F.sequence(F.col("ws"), last_start, F.col("slot")))
    )
    local_start = F.col("slot_date").cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("minute"))
    free = slots.select("barber_id", "slot_date", F.to_utc_timestamp(local_start, zone).alias("slot_start"))
    held = bookings.filter(F.col("status").isin(ACTIVE_STATUSES)).select(
        "barber_id", F.col("start_time").alias("slot_start")
    )
    return free.join(held, ["barber_id", "slot_start"], "left_anti").select("barber_id", "slot_date", "slot_start")


def available_now(barbers: DataFrame, bookings: DataFrame, as_of: dt.datetime, zone: str = LOCAL_ZONE) -> DataFrame:
    """Whether each barber is inside working hours and not in a booking now."""
    now = ts_lit(as_of)
    local = local_time(now, zone)
    minute = F.hour(local) * 60 + F.minute(local)
    h = _hours(barbers)
    works_today = F.coalesce(F.array_contains(F.col("work_days"), weekday_name(local)), F.lit(False))
    working = works_today & (minute >= F.col("ws")) & (
        minute < F.col("we")
    )
    dur = F.coalesce(F.col("service_duration_minutes"), F.lit(DEFAULT_BOOKING_MINUTES))
    busy_ids = (
        bookings.filter(
            F.col("status").isin(ACTIVE_STATUSES)
            & (F.col("start_time") <= now)
            & (F.col("start_time") + F.make_dt_interval(F.lit(0), F.lit(0), dur) > now)
        )
        .select("barber_id")
        .distinct()
        .withColumn("busy", F.lit(True))
    )
    return (
        h.withColumn("working", working)
        .join(busy_ids, "barber_id", "left")
        .select(
            "barber_id",
            "working",
            F.coalesce("busy", F.lit(False)).alias("busy"),
            (F.col("working") & ~F.coalesce("busy", F.lit(False))).alias("available"),
        )
    )


def commission_owed(barbers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Commission accrued since each barber's last settlement."""
    b = barbers.select(F.col("id").alias("barber_id"), "last_settled_at")
    done = bookings.filter(F.col("status") == "completed").select("barber_id", "completed_at", "commission_amount")
    counted = done.join(b, "barber_id").filter(
        F.col("last_settled_at").isNull() | (F.col("completed_at") > F.col("last_settled_at"))
    )
    per = counted.groupBy("barber_id").agg(
        F.count("*").alias("bookings_counted"),
        F.sum(F.coalesce("commission_amount", F.lit(0))).cast("long").alias("owed"),
    )
    return b.select("barber_id").join(per, "barber_id", "left").select(
        "barber_id",
        F.coalesce("bookings_counted", F.lit(0)).cast("long").alias("bookings_counted"),
        F.coalesce("owed", F.lit(0)).cast("long").alias("owed"),
    )


def _barber_measures(barbers: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per-barber sums, aggregated from each fact before any join."""
    bk = bookings.groupBy("barber_id").agg(
        F.count("*").alias("bookings"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.sum(F.when(F.col("status") == "completed", F.coalesce("service_price", F.lit(0)))).alias("revenue"),
    )
    rv = reviews.groupBy("barber_id").agg(
        F.count("*").alias("reviews"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    )
    owners = barbers.select(F.col("id").alias("barber_id"), "owner_id").dropDuplicates(["barber_id"])
    measures = ["bookings", "completed", "revenue", "reviews", "rating_sum", "rating_n"]
    # Grouping, unlike a join, also brings together the rows that name no barber.
    both = (
        owners.select("barber_id")
        .unionByName(bk, allowMissingColumns=True)
        .unionByName(rv, allowMissingColumns=True)
        .groupBy("barber_id")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    return both.join(owners, "barber_id", "left")


def owner_rollup(barbers: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Booking, completion, revenue and rating figures per barber, owner, platform."""
    m = _barber_measures(barbers, bookings, reviews)
    r = m.rollup("owner_id", "barber_id").agg(
        F.grouping_id().alias("gid"),
        F.sum(F.coalesce("bookings", F.lit(0))).cast("long").alias("bookings"),
        F.sum(F.coalesce("completed", F.lit(0))).cast("long").alias("completed"),
        F.sum(F.coalesce("revenue", F.lit(0))).cast("long").alias("revenue"),
        F.sum(F.coalesce("reviews", F.lit(0))).cast("long").alias("reviews"),
        F.sum("rating_sum").alias("rs"),
        F.sum("rating_n").alias("rn"),
    )
    level = F.when(F.col("gid") == 0, "barber").when(F.col("gid") == 1, "owner").otherwise("platform")
    return r.filter((F.col("gid") != 0) | F.col("barber_id").isNotNull()).select(
        level.alias("level"),
        "owner_id",
        "barber_id",
        "bookings",
        "completed",
        "revenue",
        "reviews",
        F.when(F.col("rn") > 0, F.col("rs") / F.col("rn")).cast("double").alias("mean_rating"),
    )


def owner_dashboard(owners: DataFrame, barbers: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per owner: barbers, bookings, completions, revenue, rating, commission owed."""
    m = _barber_measures(barbers, bookings, reviews).filter(F.col("owner_id").isNotNull())
    owed = commission_owed(barbers, bookings)
    counts = barbers.filter(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(F.count("*").alias("barbers"))
    per = (
        m.join(owed, "barber_id", "left")
        .groupBy("owner_id")
        .agg(
            F.sum(F.coalesce("bookings", F.lit(0))).alias("bookings"),
            F.sum(F.coalesce("completed", F.lit(0))).alias("completed"),
            F.sum(F.coalesce("revenue", F.lit(0))).alias("revenue"),
            F.sum("rating_sum").alias("rs"),
            F.sum("rating_n").alias("rn"),
            F.sum(F.coalesce("owed", F.lit(0))).alias("commission_owed"),
        )
    )
    o = owners.select(F.col("id").alias("owner_id")).dropDuplicates(["owner_id"])
    out = o.join(counts, "owner_id", "left").join(per, "owner_id", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        "owner_id",
        z("barbers"),
        z("bookings"),
        z("completed"),
        z("revenue"),
        F.when(F.col("rn") > 0, F.col("rs") / F.col("rn")).cast("double").alias("mean_rating"),
        z("commission_owed"),
    )


def go_live_readiness(barbers: DataFrame) -> DataFrame:
    """What each barber still lacks before going live, in a fixed order."""
    loc = F.col("latitude").isNull() | F.col("longitude").isNull() | ~F.coalesce("is_location_verified", F.lit(False))
    missing = F.array_compact(
        F.array(
            F.when(loc, F.lit("location")),
            F.when(is_blank(F.col("full_name")), F.lit("name")),
            F.when(is_blank(F.col("phone")), F.lit("phone")),
            F.when(is_blank(F.col("avatar_url")), F.lit("photo")),
        )
    )
    return barbers.select(F.col("id").alias("barber_id"), missing.alias("missing")).withColumn(
        "ready", F.size("missing") == 0
    )


def moderation_queues(barbers: DataFrame) -> DataFrame:
    """Approval and location queues, oldest first, rejected barbers left out.

    Positions are a row number per queue, counted in day chunks so that a
    long queue is numbered by many tasks.
    """
    not_rejected = ~F.coalesce("is_rejected", F.lit(False))
    approval = barbers.filter((F.col("is_approved") == F.lit(False)) & not_rejected).select(
        F.lit("approval").alias("queue"), F.col("id").alias("barber_id"), "created_at"
    )
    location = barbers.filter(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~F.coalesce("is_location_verified", F.lit(False))
        & not_rejected
    ).select(F.lit("location").alias("queue"), F.col("id").alias("barber_id"), "created_at")
    # Number each queue in day chunks (undated rows last): only one day's
    # entries of a queue are ever sorted together.
    day = F.coalesce(F.date_trunc("day", F.col("created_at")), F.lit("9999-12-31").cast("timestamp"))
    order = [F.col("created_at").asc_nulls_last(), F.col("barber_id").asc()]
    numbered = prefix_count_before(approval.unionByName(location), ["queue"], order, day, "_earlier")
    return numbered.select("queue", "barber_id", (F.col("_earlier") + 1).cast("int").alias("position"), "created_at")


def _public(barbers: DataFrame) -> DataFrame:
    return barbers.filter(F.coalesce("is_published", F.lit(False)) & F.coalesce("is_approved", F.lit(False)))


def map_pins(barbers: DataFrame) -> DataFrame:
    """Pins of public barbers whose location is set and verified."""
    return _public(barbers).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.coalesce("is_location_verified", F.lit(False))
    ).select(F.col("id").alias("barber_id"), "full_name", "latitude", "longitude")


def public_directory(barbers: DataFrame, services: DataFrame) -> DataFrame:
    """Public barbers with their active services, sorted by key, and lowest price."""
    svc = (
        services.filter(F.coalesce("is_active", F.lit(False)))
        .groupBy("barber_id")
        .agg(F.sort_array(F.collect_list("service_key")).alias("services"), F.min("price").alias("min_price"))
    )
    return (
        _public(barbers)
        .select(F.col("id").alias("barber_id"), "full_name", "district", "latitude", "longitude")
        .join(svc, "barber_id", "left")
        .select(
            "barber_id", "full_name", "district", "latitude", "longitude",
            F.coalesce("services", F.array().cast("array<string>")).alias("services"),
            "min_price",
        )
    )


def public_reviews(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Reviews of completed bookings, without the reviewer's identity."""
    done = bookings.filter(F.col("status") == "completed").select(F.col("id").alias("booking_id"))
    return reviews.join(done, "booking_id", "left_semi").select(
        F.col("id").alias("review_id"), "booking_id", "barber_id", "rating", "comment", "created_at"
    )


def reviewable_bookings(bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Completed bookings of registered clients with no review yet."""
    reviewed = reviews.filter(F.col("booking_id").isNotNull()).select(F.col("booking_id").alias("id"))
    return (
        bookings.filter((F.col("status") == "completed") & F.col("client_id").isNotNull())
        .join(reviewed, "id", "left_anti")
        .select(F.col("id").alias("booking_id"), "client_id", "barber_id", "completed_at")
    )


def checkin_streaks(commands: DataFrame, clients: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Distinct local check-in days, current streak and points per client.

    The streak is the run of consecutive days ending at the last check-in
    day: days minus their rank is constant along a run, so the run is one
    grouped count after one window over each client's distinct days.
    """
    days = (
        commands.filter((F.col("action") == "checkin") & F.col("actor_id").isNotNull())
        .select(F.col("actor_id").alias("client_id"), local_date(F.col("ts"), zone).alias("day"))
        .distinct()
        .join(clients.select(F.col("id").alias("client_id")).distinct(), "client_id", "left_semi")
    )
    w = Window.partitionBy("client_id").orderBy("day")
    runs = days.withColumn("run", F.date_sub(F.col("day"), F.row_number().over(w)))
    per = runs.groupBy("client_id").agg(
        F.count("*").alias("checkin_days"),
        F.max("day").alias("last_checkin_date"),
        F.max_by("run", "day").alias("_last_run"),
    )
    streak = runs.join(per.select("client_id", "_last_run"), "client_id").filter(
        F.col("run") == F.col("_last_run")
    ).groupBy("client_id").agg(F.count("*").cast("int").alias("current_streak"))
    pen = clients.select(F.col("id").alias("client_id"), "penalty_points").dropDuplicates(["client_id"])
    bonus = (F.lit(CHECKIN_POINTS) * F.col("checkin_days")).cast("long")
    return per.join(streak, "client_id").join(pen, "client_id", "left").select(
        "client_id",
        F.col("checkin_days").cast("long").alias("checkin_days"),
        "current_streak",
        "last_checkin_date",
        bonus.alias("bonus_points"),
        (bonus - F.coalesce("penalty_points", F.lit(0))).cast("long").alias("net_points"),
    )


def approve_backlog(barbers: DataFrame) -> DataFrame:
    """Approve barbers waiting for approval unless rejected; nulls stay null."""
    change = F.coalesce(F.col("is_approved") == F.lit(False), F.lit(False)) & ~F.coalesce(
        "is_rejected", F.lit(False)
    )
    return barbers.select(
        F.col("id").alias("barber_id"),
        F.when(change, F.lit(True)).otherwise(F.col("is_approved")).alias("is_approved"),
        change.alias("changed"),
    )
