"""Reminders, inbox rows, chat messages and push fan-out.

Every job takes its clock as an explicit ``as_of`` and never reads the wall
clock, so a rerun over the same input gives the same messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.expressions import html_escape, is_blank, local_when_text, ts_lit, utrim
from chairside.sources.schemas import NOTIFICATION_TYPES

REBOOK_DEFAULT_DAYS = 21
UPCOMING_FROM_MINUTES = 165
UPCOMING_TO_MINUTES = 180


def rebook_reminders(
    bookings: DataFrame, barbers: DataFrame, notifications: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Clients due a rebooking nudge, one per (client, barber) pair.

    For opted-in barbers the cutoff is ``as_of`` minus their reminder days.
    The candidate is the pair's latest completed visit at or before the
    cutoff (ties on the larger booking id). A pair is skipped when a rebook
    reminder about any booking of that pair was created at or after the
    cutoff. Newer visits and upcoming bookings do not suppress.
    """
    opted = barbers.filter(F.col("auto_reminders_enabled")).select(
        F.col("id").alias("barber_id"),
        F.col("full_name").alias("barber_name"),
        (
            ts_lit(as_of)
            - F.make_dt_interval(F.coalesce(F.col("auto_reminder_days"), F.lit(REBOOK_DEFAULT_DAYS)))
        ).alias("cutoff"),
    )
    pair_bookings = bookings.filter(F.col("client_id").isNotNull()).select(
        F.col("id").alias("related_booking_id"), "client_id", "barber_id"
    )
    sent = (
        notifications.filter((F.col("type") == "rebook_reminder") & F.col("client_id").isNotNull())
        .select("client_id", "related_booking_id", "created_at")
        .join(pair_bookings, ["related_booking_id", "client_id"])
        .groupBy("client_id", "barber_id")
        .agg(F.max("created_at").alias("last_sent"))
    )
    candidates = (
        bookings.filter(
            (F.col("status") == "completed")
            & F.col("client_id").isNotNull()
            & F.col("completed_at").isNotNull()
        )
        .select(F.col("id").alias("booking_id"), "client_id", "barber_id", "completed_at")
        .join(opted, "barber_id")
        .filter(F.col("completed_at") <= F.col("cutoff"))
    )
    suppressed = (
        sent.join(opted.select("barber_id", "cutoff"), "barber_id")
        .filter(F.col("last_sent") >= F.col("cutoff"))
        .select("client_id", "barber_id")
    )
    best = (
        candidates.join(suppressed, ["client_id", "barber_id"], "left_anti")
        .groupBy("client_id", "barber_id")
        .agg(
            F.max_by(
                F.struct("booking_id", "completed_at", "barber_name"),
                F.struct("completed_at", "booking_id"),
            ).alias("b")
        )
    )
    return best.select("client_id", "barber_id", "b.booking_id", "b.completed_at", "b.barber_name")


def rebook_notifications(due: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Inbox rows that record the reminders sent, so that a rerun skips them."""
    return due.select(
        F.sha2(F.concat_ws("|", F.lit("rebook"), "client_id", "barber_id", "booking_id",
                           F.lit(as_of.isoformat())), 256).alias("id"),
        "client_id",
        F.lit(None).cast("string").alias("barber_id"),
        F.lit("rebook_reminder").alias("type"),
        F.col("booking_id").alias("related_booking_id"),
        F.lit(None).cast("string").alias("message"),
        F.lit(False).alias("is_read"),
        ts_lit(as_of).alias("created_at"),
    )


def upcoming_due(
    bookings: DataFrame, first_tick: dt.datetime, last_tick: dt.datetime, step_minutes: int = 10
) -> DataFrame:
    """The first tick at which each confirmed, unflagged booking falls due.

    Ticks run every ``step_minutes`` from ``first_tick`` to ``last_tick``. A
    booking is due at tick t when it starts between t + 165 and t + 180
    minutes, both ends included. The first due tick sets the flag, so each
    booking is due at most once: at the earliest tick whose window holds its
    start. That tick is computed from the start time itself, so no booking
    is paired with every tick.
    """
    t0 = ts_lit(first_tick)
    t1 = ts_lit(last_tick)
    step = step_minutes * 60
    lo = F.unix_seconds(F.col("start_time")) - F.lit(UPCOMING_TO_MINUTES * 60)
    hi = F.unix_seconds(F.col("start_time")) - F.lit(UPCOMING_FROM_MINUTES * 60)
    since = F.greatest(lo, F.unix_seconds(t0)) - F.unix_seconds(t0)
    rounded_up = F.unix_seconds(t0) + F.ceil(since / F.lit(step)).cast("long") * F.lit(step)
    return (
        bookings.filter((F.col("status") == "confirmed") & ~F.coalesce(F.col("reminded_3h"), F.lit(False)))
        .select("id", "barber_id", "client_id", "start_time")
        .withColumn("_tick", rounded_up)
        .filter((F.col("_tick") <= hi) & (F.col("_tick") <= F.unix_seconds(t1)))
        .select(F.timestamp_seconds("_tick").alias("tick"), "id", "barber_id", "client_id", "start_time")
    )


def due_at_ticks(bookings: DataFrame, ticks: DataFrame) -> DataFrame:
    """The first of the given ``ticks`` at which each confirmed, unflagged booking falls due.

    Ticks may come at any time and with gaps. Bookings and ticks meet by
    quarter of an hour, so each booking sees only the ticks near its window.
    """
    quarter = 15 * 60
    start = F.unix_seconds("start_time")
    windows = (
        bookings.filter((F.col("status") == "confirmed") & ~F.coalesce(F.col("reminded_3h"), F.lit(False)))
        .select(
            "id", "barber_id", "client_id", "start_time",
            (start - UPCOMING_TO_MINUTES * 60).alias("_lo"), (start - UPCOMING_FROM_MINUTES * 60).alias("_hi"),
        )
        .withColumn("_quarter", F.explode(F.expr(f"sequence(_lo div {quarter}, _hi div {quarter})")))
    )
    clock = ticks.select("tick").distinct().withColumn("_quarter", F.expr(f"unix_seconds(tick) div {quarter}"))
    return (
        windows.join(clock, "_quarter")
        .filter(F.unix_seconds("tick").between(F.col("_lo"), F.col("_hi")))
        .groupBy("id", "barber_id", "client_id", "start_time")
        .agg(F.min("tick").alias("tick"))
        .select("tick", "id", "barber_id", "client_id", "start_time")
    )


def upcoming_messages(due: DataFrame, barbers: DataFrame, clients: DataFrame) -> DataFrame:
    """One message per due booking and chat-linked party (barber, client)."""
    to_barber = due.join(
        barbers.select(F.col("id").alias("barber_id"), F.col("telegram_chat_id").alias("chat_id")),
        "barber_id",
    ).select(
        "tick", F.col("id").alias("booking_id"), F.lit("barber").alias("recipient_role"),
        F.col("barber_id").alias("recipient_id"), "chat_id", "start_time",
    )
    to_client = due.filter(F.col("client_id").isNotNull()).join(
        clients.select(F.col("id").alias("client_id"), F.col("telegram_chat_id").alias("chat_id")),
        "client_id",
    ).select(
        "tick", F.col("id").alias("booking_id"), F.lit("client").alias("recipient_role"),
        F.col("client_id").alias("recipient_id"), "chat_id", "start_time",
    )
    return to_barber.unionByName(to_client).filter(F.col("chat_id").isNotNull())


def upcoming_reminders(
    bookings: DataFrame,
    barbers: DataFrame,
    clients: DataFrame,
    first_tick: dt.datetime,
    last_tick: dt.datetime,
) -> DataFrame:
    """Three-hour reminders over a run of ten-minute ticks."""
    return upcoming_messages(upcoming_due(bookings, first_tick, last_tick), barbers, clients)


def flag_reminded(bookings: DataFrame, due: DataFrame) -> DataFrame:
    """Set ``reminded_3h`` on every due booking, messaged or not."""
    hit = due.select(F.col("id").alias("_hit")).distinct()
    return (
        bookings.join(hit, bookings["id"] == hit["_hit"], "left")
        .withColumn("reminded_3h", F.col("reminded_3h") | F.col("_hit").isNotNull())
        .drop("_hit")
    )


def daily_due(bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Confirmed future bookings not reminded yet on the ``as_of`` UTC day."""
    today = F.to_date(ts_lit(as_of))
    return bookings.filter(
        (F.col("status") == "confirmed")
        & (F.col("start_time") > ts_lit(as_of))
        & (F.col("last_daily_reminder_date").isNull() | (F.col("last_daily_reminder_date") < today))
    )


def daily_reminders(bookings: DataFrame, clients: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The daily client reminder; ``sent`` says whether the client has a chat."""
    due = daily_due(bookings, as_of).select(F.col("id").alias("booking_id"), "client_id", "start_time")
    chats = clients.select(F.col("id").alias("client_id"), F.col("telegram_chat_id").alias("chat_id"))
    return (
        due.join(chats, "client_id", "left")
        .select("booking_id", "client_id", "chat_id", "start_time", F.col("chat_id").isNotNull().alias("sent"))
    )


def stamp_daily(bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stamp today's date on every due booking so a rerun the same day is empty."""
    today = F.to_date(ts_lit(as_of))
    due = daily_due(bookings, as_of).select(F.col("id").alias("_due"))
    return (
        bookings.join(due, bookings["id"] == due["_due"], "left")
        .withColumn(
            "last_daily_reminder_date",
            F.when(F.col("_due").isNotNull(), today).otherwise(F.col("last_daily_reminder_date")),
        )
        .drop("_due")
    )


def inquiry_notifications(changes: DataFrame) -> DataFrame:
    """One inbox row for the barber per inserted booking, walk-ins included."""
    inserts = changes.filter(F.col("op") == "insert")
    first = inserts.groupBy("id").agg(
        F.min_by(
            F.struct("barber_id", "service_label", "start_time", "written_at"),
            F.struct("written_at", "seq"),
        ).alias("r")
    )
    return first.select(
        F.col("id").alias("booking_id"),
        "r.barber_id",
        "r.service_label",
        local_when_text(F.col("r.start_time")).alias("when_text"),
        F.col("r.written_at").alias("created_at"),
    )


def _answer_type():
    confirmed = (F.col("status") == "confirmed") & ~F.col("old_status").eqNullSafe(F.lit("confirmed"))
    cancelled = (
        (F.col("status") == "cancelled")
        & ~F.col("old_status").eqNullSafe(F.lit("cancelled"))
        & ~F.col("cancelled_by").eqNullSafe(F.lit("client"))
    )
    return F.when(confirmed, F.lit("booking_confirmed")).when(cancelled, F.lit("booking_cancelled_by_barber"))


def answer_notifications(changes: DataFrame) -> DataFrame:
    """Client inbox rows for a confirmation, or a cancellation not by the client."""
    return (
        changes.filter((F.col("op") == "update") & F.col("client_id").isNotNull())
        .withColumn("type", _answer_type())
        .filter(F.col("type").isNotNull())
        .select(
            "seq",
            F.col("id").alias("booking_id"),
            "client_id",
            "type",
            local_when_text(F.col("start_time")).alias("when_text"),
            F.col("written_at").alias("created_at"),
        )
    )


def client_label(clients: DataFrame) -> DataFrame:
    """A client's name as messages show it: display name, else full name."""
    return clients.select(
        F.col("id").alias("client_id"),
        F.coalesce(
            F.when(F.col("telegram_display_name") != "", F.col("telegram_display_name")),
            F.when(F.col("full_name") != "", F.col("full_name")),
        ).alias("client_label"),
    )


def cancellation_notices(changes: DataFrame, barbers: DataFrame, clients: DataFrame) -> DataFrame:
    """Chat notices to a linked barber when a client cancels."""
    cancels = changes.filter(
        (F.col("op") == "update")
        & (F.col("status") == "cancelled")
        & ~F.col("old_status").eqNullSafe(F.lit("cancelled"))
        & (F.col("cancelled_by") == "client")
    ).select("seq", F.col("id").alias("booking_id"), "barber_id", "client_id", "start_time")
    chats = barbers.filter(F.col("telegram_chat_id").isNotNull()).select(
        F.col("id").alias("barber_id"), F.col("telegram_chat_id").alias("chat_id")
    )
    return (
        cancels.join(chats, "barber_id")
        .join(client_label(clients), "client_id", "left")
        .select("seq", "booking_id", "barber_id", "chat_id", "client_label", "start_time")
    )


def review_broadcast(
    reviews: DataFrame, barbers: DataFrame, clients: DataFrame, day_start: dt.datetime, day_end: dt.datetime
) -> DataFrame:
    """Send each review of a time window to every chat-linked client but its author."""
    return broadcast_reviews(reviews_between(reviews, day_start, day_end), barbers, clients)


def reviews_between(reviews: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Reviews created from ``start`` on and before ``end``."""
    return reviews.filter((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end)))


# Messages that may be shipped whole to every task: at most this many rows
# and this many bytes of text; beyond either the fan-out is spread by buckets.
BROADCAST_REVIEW_LIMIT = 50_000
BROADCAST_REVIEW_BYTES = 32 * 1024 * 1024
#: Linked clients that get a message one after another before the next message has its turn.
RECIPIENTS_IN_LIST = 256


def described_reviews(reviews: DataFrame, barbers: DataFrame) -> DataFrame:
    """What messages say of each review: barber's name, rating and escaped comment."""
    names = barbers.select(F.col("id").alias("barber_id"), F.col("full_name").alias("barber_name")).dropDuplicates(
        ["barber_id"]
    )
    return reviews.join(names, "barber_id", "left").select(
        F.col("id").alias("review_id"),
        F.col("client_id").alias("author_id"),
        "barber_id",
        "barber_name",
        "rating",
        F.when(~is_blank(F.col("comment")), html_escape(utrim(F.col("comment")))).alias("comment_html"),
        "created_at",
    )


def linked_clients(clients: DataFrame) -> DataFrame:
    """Clients that a chat message can reach: ``recipient_id``, ``chat_id``."""
    return clients.filter(F.col("telegram_chat_id").isNotNull()).select(
        F.col("id").alias("recipient_id"), F.col("telegram_chat_id").alias("chat_id")
    )


def send_to_all(
    messages: DataFrame, linked: DataFrame, limit: int = BROADCAST_REVIEW_LIMIT, byte_limit: int = BROADCAST_REVIEW_BYTES
) -> DataFrame:
    """Each message with every linked client except its ``author_id``.

    The result is messages times clients by nature, so all work on a message
    belongs before this step, and no shuffle after it. The clients are
    gathered in short lists, which are spread over all tasks and unfolded
    last. A message's copies then follow one another, and the same clients
    come again with the next message, so files of the result take next to no
    room. The messages are measured first, in rows and bytes: within both
    limits they are broadcast. Above, each is copied into every bucket of
    lists and the two meet in an equi-join, so no side has to fit in memory.
    """
    spark = messages.sparkSession
    lists = max(1, -(-linked.count() // RECIPIENTS_IN_LIST))
    buckets = min(lists, max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism))
    gathered = (
        linked.withColumn("_list", F.pmod(F.xxhash64("recipient_id", "chat_id"), F.lit(lists)))
        .repartition(buckets, "_list")
        .groupBy("_list")
        .agg(F.collect_list(F.struct("recipient_id", "chat_id")).alias("_to"))
    )
    size = messages.agg(
        F.count("*").alias("n"), F.sum(F.octet_length(F.to_json(F.struct(*messages.columns)))).alias("bytes")
    ).first()
    if size.n <= limit and (size.bytes or 0) <= byte_limit:
        met = gathered.crossJoin(F.broadcast(messages))
    else:
        spread = messages.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        met = gathered.withColumn("_b", F.pmod("_list", F.lit(buckets)).cast("int")).join(spread, "_b")
    return (
        met.select(*messages.columns, F.inline("_to"))
        .filter(F.col("author_id").isNull() | (F.col("author_id") != F.col("recipient_id")))
    )


def broadcast_reviews(
    reviews: DataFrame, barbers: DataFrame, clients: DataFrame, limit: int = BROADCAST_REVIEW_LIMIT,
    byte_limit: int = BROADCAST_REVIEW_BYTES,
) -> DataFrame:
    """Render review messages for every linked client except each author."""
    described = described_reviews(reviews, barbers).drop("barber_id", "created_at")
    return send_to_all(described, linked_clients(clients), limit, byte_limit).select(
        "review_id", "recipient_id", "chat_id", "barber_name", "rating", "comment_html"
    )


def recipient(notifications: DataFrame) -> DataFrame:
    """Add ``recipient_id``: the barber when set, else the client."""
    return notifications.withColumn("recipient_id", F.coalesce(F.col("barber_id"), F.col("client_id")))


def latest_notifications(
    notifications: DataFrame, k: int = 5, type_filter: str | None = None, per_recipient: bool = True
) -> DataFrame:
    """The k newest inbox rows per recipient (or overall), newest first.

    Rows rank by creation time, nulls last, then by larger id. Per recipient
    the ranking is a window with a group limit that Spark applies before the
    shuffle too, so a busy recipient is cut down map-side. Overall it is a
    plain top-k, which Spark also computes per partition first.
    """
    rows = recipient(notifications).filter(F.col("recipient_id").isNotNull())
    if type_filter is not None:
        rows = rows.filter(F.col("type") == type_filter)
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    if not per_recipient:
        top = rows.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.withColumn("rank", F.row_number().over(w)).select(
            "recipient_id", "rank", F.col("id").alias("notification_id"), "type", "created_at"
        )
    w = Window.partitionBy("recipient_id").orderBy(*order)
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("recipient_id", "rank", F.col("id").alias("notification_id"), "type", "created_at")
    )


def upsert_subscriptions(commands: DataFrame) -> DataFrame:
    """Push subscriptions after every subscribe call, in (ts, seq) order.

    Nothing removes a subscription here, so the first accepted writer of an
    endpoint holds it for good and every other user's write is refused. The
    table is therefore the first writer per endpoint with the fields of its
    own last write: two grouped aggregations, no ordered replay.
    """
    subs = commands.filter(
        (F.col("action") == "subscribe") & F.col("actor_id").isNotNull() & F.col("endpoint").isNotNull()
    )
    holders = subs.groupBy("endpoint").agg(
        F.min_by("actor_id", F.struct("ts", "seq")).alias("actor_id")
    )
    own = subs.join(holders, ["endpoint", "actor_id"], "left_semi")
    last = own.groupBy("endpoint", F.col("actor_id").alias("user_id")).agg(
        F.max_by(F.struct("p256dh", "auth_key", "user_agent", "ts"), F.struct("ts", "seq")).alias("w")
    )
    return last.select(
        F.col("endpoint"),
        "user_id",
        F.col("w.p256dh").alias("p256dh"),
        F.col("w.auth_key").alias("auth_key"),
        F.substring(F.col("w.user_agent"), 1, 300).alias("user_agent"),
        F.col("w.ts").alias("updated_at"),
    )


# Push title and fallback body per inbox type; the last entry is the default.
PUSH_TEXT = {
    "booking_inquiry": ("New booking request", "You have a new booking request"),
    "booking_confirmed": ("Booking confirmed", "Your booking has been confirmed"),
    "booking_cancelled_by_barber": ("Booking cancelled", "Your booking was cancelled"),
    None: ("Notification", "You have a new notification"),
}


def push_payload(n: DataFrame) -> DataFrame:
    """Render the push JSON: title, body, address and tag by inbox type."""
    title = F.lit(PUSH_TEXT[None][0])
    body = F.lit(PUSH_TEXT[None][1])
    for kind, (t, b) in PUSH_TEXT.items():
        if kind is None:
            continue
        title = F.when(F.col("type") == kind, F.lit(t)).otherwise(title)
        body = F.when(F.col("type") == kind, F.lit(b)).otherwise(body)
    url = F.when(F.col("barber_id").isNotNull(), F.lit("/dashboard")).otherwise(F.lit("/my-bookings"))
    payload = F.to_json(
        F.struct(
            title.alias("title"),
            F.coalesce(F.when(F.col("message") != "", F.col("message")), body).alias("body"),
            url.alias("url"),
            F.coalesce(F.col("related_booking_id"), F.col("id")).alias("tag"),
        )
    )
    return n.withColumn("payload", payload)


def push_fanout(notifications: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One push per notification and device; skips reported per notification."""
    n = push_payload(recipient(notifications))
    devices = subscriptions.select(F.col("user_id").alias("recipient_id"), "endpoint")
    joined = n.join(devices, "recipient_id", "left")
    status = (
        F.when(F.col("recipient_id").isNull(), F.lit("no_recipient"))
        .when(F.col("endpoint").isNull(), F.lit("no_device"))
        .otherwise(F.lit("payload"))
    )
    return joined.select(
        F.col("id").alias("notification_id"),
        "recipient_id",
        "endpoint",
        status.alias("status"),
        F.when(status == "payload", F.col("payload")).alias("payload"),
    )


def prune_subscriptions(receipts: DataFrame, subscriptions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count sent and pruned pushes per notification; drop gone endpoints.

    ``receipts`` holds ``(notification_id, endpoint, http_status)``. A 404 or
    410 answer means the device is gone and its subscription is removed;
    other failures leave it in place.
    """
    gone = F.col("http_status").isin(404, 410)
    ok = (F.col("http_status") >= 200) & (F.col("http_status") < 300)
    counts = receipts.groupBy("notification_id").agg(
        F.count_if(ok).alias("sent"), F.count_if(gone).alias("pruned")
    )
    dead = receipts.filter(gone).select("endpoint").distinct()
    kept = subscriptions.join(dead, "endpoint", "left_anti")
    return counts, kept


def sendable_outbox(notifications: DataFrame) -> DataFrame:
    """Inbox rows that can be delivered: known type and exactly one recipient."""
    one = F.col("client_id").isNull() != F.col("barber_id").isNull()
    return notifications.filter(F.col("type").isin(NOTIFICATION_TYPES) & one).select(
        F.col("id").alias("message_id"),
        F.coalesce("client_id", "barber_id").alias("recipient_id"),
        F.when(F.col("client_id").isNotNull(), F.lit("client")).otherwise(F.lit("barber")).alias("recipient_role"),
        "type",
        "related_booking_id",
        F.col("message").alias("body"),
        F.to_date("created_at").alias("created_date"),
    )
