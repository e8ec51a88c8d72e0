"""Booking lifecycle: admission, completion, no-shows, penalties, deposits.

Commands are replayed in ``(ts, seq)`` order. Where an outcome depends on
earlier outcomes, the dependency is reduced to per-key running aggregates
(windows or grouped ``min``), never to pairs of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.expressions import ts_lit, utc_midnight
from chairside.functions.prefix import prefix_max_before
from chairside.sources.schemas import ACTIVE_STATUSES

DEFAULT_FLAT_FEE = 1000
DEFAULT_PERCENT = 3
NO_SHOW_PENALTY = 500
LATE_CANCEL_PENALTY = 500
DEPOSIT_RATE = "0.20"


def _active(df: DataFrame) -> Column:
    return F.col("status").isin(ACTIVE_STATUSES)


def active_clients(clients: DataFrame, bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clients with an active booking starting at or after midnight of ``as_of``."""
    since = utc_midnight(ts_lit(as_of))
    live = (
        bookings.filter(_active(bookings) & (F.col("start_time") >= since) & F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count("*").alias("active_count"), F.min("start_time").alias("next_start"))
    )
    ids = clients.select(F.col("id").alias("client_id")).distinct()
    return live.join(ids, "client_id", "left_semi")


def slot_conflicts(bookings: DataFrame) -> DataFrame:
    """Active bookings sharing barber and start time, and which holds the slot.

    Group size and holder come from one grouped aggregation, which combines
    map-side, so a barber with many bookings is never sorted in one task.
    """
    active = bookings.filter(_active(bookings)).select("id", "barber_id", "start_time", "created_at")
    order = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("id"))
    groups = (
        active.groupBy("barber_id", "start_time")
        .agg(F.count("*").alias("group_size"), F.min_by("id", order).alias("holder"))
        .filter(F.col("group_size") >= 2)
    )
    return active.join(groups, ["barber_id", "start_time"]).select(
        F.col("id").alias("booking_id"),
        "barber_id",
        "start_time",
        "group_size",
        (F.col("id") == F.col("holder")).alias("holds_slot"),
    )


def book_requests(commands: DataFrame) -> DataFrame:
    return commands.filter(F.col("action") == "book")


def _latest_active_start(bookings: DataFrame) -> DataFrame:
    """Per client, the latest start among pending or confirmed bookings."""
    return (
        bookings.filter(_active(bookings) & F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.max("start_time").alias("_last_active_start"))
    )


def authorize_booking_inserts(commands: DataFrame, bookings: DataFrame) -> DataFrame:
    """Insert policy per booking request, against the bookings as they stand."""
    req = book_requests(commands).join(_latest_active_start(bookings), "client_id", "left")
    busy = F.col("_last_active_start") >= utc_midnight(F.col("ts"))
    reason = (
        F.when(F.col("actor_id").isNull(), F.lit("anonymous"))
        .when(F.col("client_id").isNull() & (F.col("barber_id") == F.col("actor_id")), F.lit("walk_in"))
        .when(F.col("client_id").isNull() | (F.col("client_id") != F.col("actor_id")), F.lit("not_own"))
        .when(F.coalesce(busy, F.lit(False)), F.lit("client_active"))
        .otherwise(F.lit("ok"))
    )
    return req.select("seq", reason.isin("ok", "walk_in").alias("allowed"), reason.alias("reason"))


HOT_KEY_ROWS = 100_000


def _sharing_a_key(accepted: DataFrame, undecided: DataFrame) -> DataFrame:
    """The accepted requests with the client or the slot of an undecided one."""
    clients = undecided.select("ckey").distinct().withColumn("_client", F.lit(True))
    slots = undecided.select("barber_id", "start_time").distinct().withColumn("_slot", F.lit(True))
    return (
        accepted.join(clients, "ckey", "left")
        .join(slots, ["barber_id", "start_time"], "left")
        .filter(F.col("_client").isNotNull() | F.col("_slot").isNotNull())
        .select(*accepted.columns)
    )


def admit_bookings(
    commands: DataFrame, bookings: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Decide booking requests one at a time in (ts, seq) order.

    Outcome, first match: ``unauthorised``, ``invalid``, ``client_active``,
    ``slot_taken``, else ``accepted``. Accepted requests count as pending
    bookings for the requests after them; rejected ones hold nothing.

    Requests that stored bookings or policy already settle are decided at
    once. The rest are decided in rounds: a request is settled as soon as no
    earlier undecided request could still change its fate (same slot, or same
    client starting on or after its day). Every round settles at least the
    earliest undecided request, and usually all requests of a group at once,
    so the number of rounds follows the longest chain of true conflicts.
    Each round is a running maximum per client and per slot, computed in
    hour chunks so that a hot client or slot is never sorted in one task; no
    pairs of rows are formed within a client or a slot. A round carries only
    the accepted requests that share a client or a slot with an undecided one.
    """
    spark = commands.sparkSession
    req = book_requests(commands).select(
        "seq", "ts", "actor_id", "barber_id", "client_id", "start_time",
        utc_midnight(F.col("ts")).alias("day0"),
        # Walk-ins have no client rule; give each its own key so they never
        # gather into one window partition.
        F.coalesce(F.col("client_id"), F.concat(F.lit("#"), F.col("seq").cast("string"))).alias("ckey"),
    )
    unauthorised = (
        F.col("actor_id").isNull()
        | (F.col("client_id").isNotNull() & (F.col("client_id") != F.col("actor_id")))
        | (F.col("client_id").isNull() & ~F.col("barber_id").eqNullSafe(F.col("actor_id")))
    )
    invalid = F.col("barber_id").isNull() | F.col("start_time").isNull()
    held = (
        bookings.filter(_active(bookings))
        .select("barber_id", "start_time")
        .distinct()
        .withColumn("_held", F.lit(True))
    )
    req = (
        req.join(_latest_active_start(bookings), "client_id", "left")
        .join(held, ["barber_id", "start_time"], "left")
        .withColumn(
            "static",
            F.when(unauthorised, F.lit("unauthorised"))
            .when(invalid, F.lit("invalid"))
            .when(
                F.col("client_id").isNotNull() & (F.col("_last_active_start") >= F.col("day0")),
                F.lit("client_active"),
            )
            .when(F.col("_held").isNotNull(), F.lit("rejected")),
        )
    )
    settled = req.filter(F.col("static").isNotNull() & (F.col("static") != "rejected"))
    doomed = req.filter(F.col("static") == "rejected")
    open_ = req.filter(F.col("static").isNull()).select(
        "seq", "ts", "client_id", "ckey", "barber_id", "start_time", "day0"
    )

    # A request that shares neither its client nor its slot with any other
    # open request cannot be affected by, or affect, another: accept it now.
    # Only the requests in real conflict groups go through the rounds.
    per_client = open_.groupBy("ckey").agg(F.count("*").alias("_nc"))
    per_slot = open_.groupBy("barber_id", "start_time").agg(F.count("*").alias("_ns"))
    sized = open_.join(per_client, "ckey").join(per_slot, ["barber_id", "start_time"]).checkpoint()
    alone = (F.col("_nc") == 1) & (F.col("_ns") == 1)
    free = sized.filter(alone).select(*open_.columns)
    # Running maxima are split into hour chunks only when some client or
    # slot is large enough to be worth spreading; the sizes are known here.
    biggest = sized.agg(F.max("_nc").alias("c"), F.max("_ns").alias("s")).first()
    chunked = max(biggest.c or 0, biggest.s or 0) > hot_key_rows

    accepted = free
    carried = spark.createDataFrame([], open_.schema)
    undecided = sized.filter(~alone).select(*open_.columns)
    order = ["ts", "seq"]
    hour = F.date_trunc("hour", F.col("ts"))
    while not undecided.isEmpty():
        both = undecided.withColumn("_acc", F.lit(False)).unionByName(
            carried.withColumn("_acc", F.lit(True))
        )
        both = prefix_max_before(
            both, ["ckey"], order, hour,
            {
                "_acc_start": F.when(F.col("_acc"), F.col("start_time")),
                "_und_start": F.when(~F.col("_acc"), F.col("start_time")),
            },
            chunked,
        )
        both = prefix_max_before(
            both, ["barber_id", "start_time"], order, hour,
            {"_acc_slot": F.col("_acc").cast("int"), "_und_slot": (~F.col("_acc")).cast("int")},
            chunked,
        )
        is_reg = F.col("client_id").isNotNull()
        scored = both.filter(~F.col("_acc")).select(
            *open_.columns,
            (is_reg & F.coalesce(F.col("_acc_start") >= F.col("day0"), F.lit(False))).alias("_cblock"),
            (is_reg & F.coalesce(F.col("_und_start") >= F.col("day0"), F.lit(False))).alias("_cwait"),
            F.coalesce(F.col("_acc_slot") == 1, F.lit(False)).alias("_sblock"),
            F.coalesce(F.col("_und_slot") == 1, F.lit(False)).alias("_swait"),
        )
        rejected_now = F.col("_cblock") | F.col("_sblock")
        accept_now = ~rejected_now & ~F.col("_cwait") & ~F.col("_swait")
        scored = scored.withColumn(
            "_fate", F.when(rejected_now, F.lit("r")).when(accept_now, F.lit("a"))
        ).checkpoint()
        newly = scored.filter(F.col("_fate") == "a").select(*open_.columns)
        accepted = accepted.unionByName(newly)
        undecided = scored.filter(F.col("_fate").isNull()).select(*open_.columns)
        carried = _sharing_a_key(carried.unionByName(newly), undecided).checkpoint()

    # Label every request that did not get in: the client rule is checked
    # before the slot rule, against the bookings accepted before it.
    losers = open_.join(accepted.select("seq"), "seq", "left_anti").unionByName(
        doomed.select(*open_.columns)
    )
    marked = losers.withColumn("_acc", F.lit(False)).unionByName(accepted.withColumn("_acc", F.lit(True)))
    marked = prefix_max_before(
        marked, ["ckey"], order, hour, {"_acc_start": F.when(F.col("_acc"), F.col("start_time"))}, chunked
    )
    labelled = marked.withColumn(
        "outcome",
        F.when(F.col("_acc"), F.lit("accepted"))
        .when(
            F.col("client_id").isNotNull() & F.coalesce(F.col("_acc_start") >= F.col("day0"), F.lit(False)),
            F.lit("client_active"),
        )
        .otherwise(F.lit("slot_taken")),
    ).select("seq", "outcome")
    result = settled.select("seq", F.col("static").alias("outcome")).unionByName(labelled)
    return result.select("seq", "outcome", (F.col("outcome") == "accepted").alias("accepted"))


def accepted_as_bookings(commands: DataFrame, outcomes: DataFrame, clients: DataFrame, services: DataFrame) -> DataFrame:
    """Accepted requests as new pending bookings, with snapshot details copied."""
    snap = snapshot_bookings(book_requests(commands), clients, services)
    acc = outcomes.filter(F.col("accepted")).select("seq")
    rows = snap.join(acc, "seq", "left_semi").join(
        book_requests(commands).select("seq", "ts"), "seq"
    )
    return rows.select(
        F.sha2(F.concat_ws(":", F.lit("booking"), F.col("seq").cast("string")), 256).alias("id"),
        "barber_id",
        "client_id",
        "client_name",
        "client_phone",
        "start_time",
        F.lit("pending").alias("status"),
        F.col("ts").alias("created_at"),
        "service_key",
        "service_duration_minutes",
        "service_label",
        "service_price",
    )


def snapshot_bookings(requests: DataFrame, clients: DataFrame, services: DataFrame) -> DataFrame:
    """Booking rows from requests, copying client and service details as of now.

    A barber that lists one key twice uses the row updated last (then the
    larger id), picked with a grouped ``max_by`` before the join.
    """
    svc = services.groupBy("barber_id", "service_key").agg(
        F.max_by(
            F.struct("duration_minutes", "price", "custom_label"), F.struct("updated_at", "id")
        ).alias("s")
    )
    people = clients.select(
        F.col("id").alias("client_id"), F.col("full_name").alias("_cname"), F.col("phone").alias("_cphone")
    ).dropDuplicates(["client_id"])
    req = requests.select("seq", "barber_id", "client_id", "start_time", "service_key", "client_name")
    joined = req.join(people, "client_id", "left").join(svc, ["barber_id", "service_key"], "left")
    walk_in = F.col("client_id").isNull()
    label = F.when(
        F.col("s").isNotNull(),
        F.when(F.col("service_key").startswith("custom_"), F.col("s.custom_label")).otherwise(F.col("service_key")),
    )
    return joined.select(
        "seq",
        "barber_id",
        "client_id",
        "start_time",
        "service_key",
        F.when(walk_in, F.coalesce(F.col("client_name"), F.lit(""))).otherwise(F.col("_cname")).alias("client_name"),
        F.when(walk_in, F.lit(None).cast("string")).otherwise(F.col("_cphone")).alias("client_phone"),
        F.col("s.duration_minutes").alias("service_duration_minutes"),
        F.col("s.price").alias("service_price"),
        label.alias("service_label"),
    )


def settle_barber_marks(commands: DataFrame, bookings: DataFrame) -> DataFrame:
    """Outcome of every complete and no_show command, in (ts, seq) order.

    Guards, first failure wins: not_found, not_your_booking, not_confirmed,
    too_early, else ok. Only the first command that passes all guards on a
    booking succeeds; it moves the booking out of ``confirmed``, so later
    commands that would have passed, or were only too early, become
    not_confirmed. One grouped ``min`` per booking finds that command.
    """
    marks = commands.filter(F.col("action").isin("complete", "no_show")).select(
        "seq", "ts", "actor_id", "action", "booking_id", "price"
    )
    b = bookings.select(
        F.col("id").alias("booking_id"),
        F.col("barber_id").alias("_barber"),
        F.col("client_id").alias("_client"),
        F.col("status").alias("_status"),
        F.col("start_time").alias("_start"),
        F.lit(True).alias("_found"),
    ).dropDuplicates(["booking_id"])
    j = marks.join(b, "booking_id", "left")
    static = (
        F.when(F.col("_found").isNull(), F.lit("not_found"))
        .when(F.col("actor_id").isNull() | (F.col("actor_id") != F.col("_barber")), F.lit("not_your_booking"))
        .when(F.col("_status") != "confirmed", F.lit("not_confirmed"))
        .when(F.col("_start") > F.col("ts"), F.lit("too_early"))
        .otherwise(F.lit("ok"))
    )
    j = j.withColumn("static", static)
    winner = (
        j.filter(F.col("static") == "ok")
        .groupBy("booking_id")
        .agg(F.min(F.struct("ts", "seq")).alias("_win"))
    )
    pos = F.struct("ts", "seq")
    outcome = (
        F.when(F.col("_win").isNull() | (pos < F.col("_win")), F.col("static"))
        .when(pos == F.col("_win"), F.lit("ok"))
        .when(F.col("static") == "not_your_booking", F.col("static"))
        .otherwise(F.lit("not_confirmed"))
    )
    return j.join(winner, "booking_id", "left").withColumn("outcome", outcome)


def _commission(price: Column, flat: Column, percent: Column, client: Column) -> Column:
    fee = flat + F.round(price.cast("decimal(18,4)") * percent / F.lit(100), 0)
    return F.when(client.isNull(), F.lit(0)).otherwise(fee.cast("int"))


def complete_bookings(commands: DataFrame, bookings: DataFrame, barbers: DataFrame) -> DataFrame:
    """Settle complete commands with price, completion time and commission."""
    rates = barbers.select(
        F.col("id").alias("_barber"),
        F.col("commission_flat").alias("_flat"),
        F.col("commission_percent").alias("_pct"),
    ).dropDuplicates(["_barber"])
    s = settle_barber_marks(commands, bookings).filter(F.col("action") == "complete").join(rates, "_barber", "left")
    ok = F.col("outcome") == "ok"
    flat = F.coalesce(F.col("_flat"), F.lit(DEFAULT_FLAT_FEE))
    pct = F.coalesce(F.col("_pct"), F.lit(DEFAULT_PERCENT).cast("decimal(7,4)"))
    return s.select(
        "seq",
        "booking_id",
        "outcome",
        F.when(ok, F.col("price")).alias("service_price"),
        F.when(ok, F.col("ts")).alias("completed_at"),
        F.when(ok, _commission(F.col("price"), flat, pct, F.col("_client"))).alias("commission_amount"),
    )


def mark_no_shows(commands: DataFrame, bookings: DataFrame) -> DataFrame:
    """Settle no_show commands and the penalty charged to registered clients."""
    s = settle_barber_marks(commands, bookings).filter(F.col("action") == "no_show")
    charged = (F.col("outcome") == "ok") & F.col("_client").isNotNull()
    return s.select(
        "seq",
        "booking_id",
        F.col("_client").alias("client_id"),
        "outcome",
        F.when(charged, F.lit(NO_SHOW_PENALTY)).otherwise(F.lit(0)).alias("penalty"),
    )


def with_marks(bookings: DataFrame, marks: DataFrame, status: str) -> DataFrame:
    """Bookings with ``status`` where a mark succeeded, and the price, time and commission that it carries."""
    values = [c for c in ("service_price", "completed_at", "commission_amount") if c in marks.columns]
    ok = marks.filter(F.col("outcome") == "ok").select(
        F.col("booking_id").alias("id"), F.struct(F.lit(status).alias("status"), *values).alias("_mark")
    )
    hit = F.col("_mark").isNotNull()
    return bookings.join(ok, "id", "left").select(
        *[
            F.when(hit, F.col(f"_mark.{c}")).otherwise(F.col(c)).alias(c) if c in ("status", *values) else F.col(c)
            for c in bookings.columns
        ]
    )


def apply_barber_marks(bookings: DataFrame, commands: DataFrame, barbers: DataFrame) -> DataFrame:
    """Bookings after the successful complete and no_show commands."""
    completed = with_marks(bookings, complete_bookings(commands, bookings, barbers), "completed")
    return with_marks(completed, mark_no_shows(commands, bookings), "no_show")


def penalty_totals(clients: DataFrame, changes: DataFrame, no_shows: DataFrame) -> DataFrame:
    """New penalty points per client: no-show marks and late client cancels."""
    ns = (
        no_shows.filter((F.col("outcome") == "ok") & F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count("*").alias("no_shows"))
    )
    lc = (
        changes.filter(
            (F.col("op") == "update")
            & (F.col("old_status") == "confirmed")
            & (F.col("status") == "cancelled")
            & (F.col("cancelled_by") == "client")
            & F.col("client_id").isNotNull()
        )
        .groupBy("client_id")
        .agg(F.count("*").alias("late_cancels"))
    )
    base = clients.select(F.col("id").alias("client_id"))
    out = base.join(ns, "client_id", "left").join(lc, "client_id", "left")
    n = F.coalesce(F.col("no_shows"), F.lit(0)).cast("long")
    c = F.coalesce(F.col("late_cancels"), F.lit(0)).cast("long")
    return out.select(
        "client_id", n.alias("no_shows"), c.alias("late_cancels"), (F.lit(NO_SHOW_PENALTY) * (n + c)).cast("long").alias("penalty_added")
    )


def pending_acknowledgements(changes: DataFrame, commands: DataFrame, bookings: DataFrame) -> DataFrame:
    """Whether each booking's client still has to acknowledge a change.

    A confirmation, or a cancellation not made by the client, raises the
    flag; the client's acknowledge command clears it. The latest event wins,
    a clear on a tie. A grouped ``max_by`` keeps it one aggregation.
    """
    raises = changes.filter(
        (F.col("op") == "update")
        & F.col("is_transition")
        & (
            (F.col("status") == "confirmed")
            | ((F.col("status") == "cancelled") & ~F.col("cancelled_by").eqNullSafe(F.lit("client")))
        )
    ).select(F.col("id").alias("booking_id"), F.col("written_at").alias("at"), F.lit(False).alias("clear"))
    owners = bookings.select(F.col("id").alias("booking_id"), F.col("client_id").alias("_client"))
    clears = (
        commands.filter(F.col("action") == "acknowledge")
        .join(owners, "booking_id")
        .filter(F.col("actor_id") == F.col("_client"))
        .select("booking_id", F.col("ts").alias("at"), F.lit(True).alias("clear"))
    )
    ev = raises.unionByName(clears)
    last = ev.groupBy("booking_id").agg(F.max_by(F.struct("at", "clear"), F.struct("at", "clear")).alias("e"))
    return last.select("booking_id", (~F.col("e.clear")).alias("ack_needed"), F.col("e.at").alias("last_event_at"))


def assign_deposits(changes: DataFrame) -> DataFrame:
    """Deposit fixed at a booking's first pending-to-confirmed change."""
    first = (
        changes.filter(
            (F.col("op") == "update") & (F.col("old_status") == "pending") & (F.col("status") == "confirmed")
        )
        .groupBy("id")
        .agg(F.min_by(F.struct("written_at", "service_price"), F.struct("written_at", "seq")).alias("c"))
    )
    amount = (F.col("c.service_price").cast("decimal(18,2)") * F.lit(DEPOSIT_RATE).cast("decimal(3,2)")).cast(
        "decimal(18,2)"
    )
    return first.select(
        F.col("id").alias("booking_id"),
        F.col("c.written_at").alias("confirmed_at"),
        amount.alias("deposit_amount"),
        F.when(F.col("c.service_price").isNull(), F.lit("not_required")).otherwise(F.lit("pending")).alias(
            "deposit_status"
        ),
    )


def deposit_outcomes(changes: DataFrame) -> DataFrame:
    """Refund or forfeit paid deposits when a booking is cancelled or missed."""
    q = changes.filter(
        (F.col("op") == "update")
        & F.col("is_transition")
        & F.col("status").isin("cancelled", "no_show")
        & (F.col("old_deposit_status") == "paid")
    )
    ahead = F.unix_micros(F.col("start_time")) - F.unix_micros(F.col("written_at")) >= F.lit(24 * 3600 * 1_000_000)
    outcome = (
        F.when(F.col("status") == "no_show", F.lit("forfeited"))
        .when(F.col("cancelled_by") == "client", F.when(ahead, F.lit("refund_due")).otherwise(F.lit("forfeited")))
        .otherwise(F.lit("refund_due"))
    )
    last = q.withColumn("outcome", outcome).groupBy("id").agg(
        F.max_by(F.struct("status", "outcome", "written_at"), F.struct("written_at", "seq")).alias("r")
    )
    return last.select(
        F.col("id").alias("booking_id"),
        F.col("r.status").alias("new_status"),
        F.col("r.outcome").alias("deposit_status"),
        F.col("r.written_at").alias("decided_at"),
    )
