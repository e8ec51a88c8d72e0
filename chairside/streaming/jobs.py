"""Structured Streaming jobs over the marketplace logs.

Every job reads its log as a file stream with the declared schema, keeps its
progress in a checkpoint, and writes each micro-batch into a folder named by
the batch id. A batch that is replayed after a crash overwrites its own
folder, so a restart never emits a message twice. Cross-batch memory lives
in state tables written per batch beside the output.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.expressions import ts_lit
from chairside.operators import accounts as A
from chairside.operators import chat_text as CT
from chairside.operators import linking as K
from chairside.operators import notifications as N
from chairside.operators import payments as P
from chairside.sources import schemas
from chairside.sources.tables import is_folder, load_bookings, path_exists, read_table, table_path
from chairside.plans.publish import new_profiles
from chairside.streaming.booking_state import KEPT_WRITES, kept_writes, messages_of_writes, replay_writes
from chairside.streaming.state import change_state, current_state, state_before

MESSAGE_SCHEMA = "seq long, kind string, booking_id string, recipient_id string"


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's files as a stream, read with the declared schema."""
    path = table_path(spark, data_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not is_folder(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _batch_dir(out: str, part: str, batch_id: int) -> str:
    return f"{out}/{part}/batch={batch_id}"


def _earlier(spark: SparkSession, out: str, part: str, batch_id: int, schema) -> DataFrame:
    """State rows written by batches before ``batch_id`` (none on the first)."""
    base = f"{out}/{part}"
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(base).filter(F.col("batch") < batch_id).drop("batch")


def _read_output(spark: SparkSession, out: str, part: str, schema: str) -> DataFrame:
    base = f"{out}/{part}"
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(base).drop("batch")


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, state_partitions: int | None = None) -> None:
    """Process everything available now, then stop; resumable from the checkpoint.

    ``state_partitions`` sets how many partitions the batches of a stream are
    shuffled into. The stream takes the number over when it starts, so it is
    applied only until then.
    """
    spark = stream.sparkSession
    prior = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prior)
    q.awaitTermination()


def default_state_partitions(spark: SparkSession) -> int:
    """One state partition per core the cluster offers by default."""
    return max(int(spark.sparkContext.defaultParallelism), 1)


# Booking writes -------------------------------------------------------------

PENALTY_TOTALS = "client_id string, penalty_points long"
ACK_FLAGS = "booking_id string, client_id string, raised_by long"


def penalty_totals_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Penalty points that the booking stream has charged each client: ``client_id``, ``penalty_points``."""
    return current_state(spark, f"{out}/penalty_totals", PENALTY_TOTALS, "client_id")


def acknowledgements_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Bookings whose client has something to acknowledge, and the write that last asked for it."""
    return current_state(spark, f"{out}/ack_flags", ACK_FLAGS, "booking_id")


def stream_booking_events(
    spark: SparkSession, data_dir: str, out: str, files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Booking writes as a stream: keep each booking's last write, emit messages.

    Late writes go to ``late``; client penalties for late cancellations go to
    ``penalties``; writes that raise the client's acknowledgement flag go to
    ``ack_raises``. Chat notices are kept only for chat-linked barbers. What
    these add up to is kept in ``penalty_totals`` and ``ack_flags``, and the
    last write of each booking in ``kept_writes``.
    """
    versions = table_stream(spark, data_dir, "booking_versions", files_per_batch)
    linked = read_table(spark, data_dir, "barbers").filter(F.col("telegram_chat_id").isNotNull()).select(
        F.col("id").alias("recipient_id")
    )

    def handle(writes: DataFrame, batch_id: int) -> None:
        kept = state_before(spark, f"{out}/kept_writes", batch_id, KEPT_WRITES, "id")
        replayed = replay_writes(writes, kept).persist()
        change_state(kept_writes(replayed), f"{out}/kept_writes", batch_id, "id")
        batch = messages_of_writes(replayed).persist()
        msgs = batch.filter(~F.col("kind").isin("late", "late_cancel_penalty", "ack_raise"))
        notices = msgs.filter(F.col("kind") == "cancellation_notice").join(linked, "recipient_id", "left_semi")
        msgs = msgs.filter(F.col("kind") != "cancellation_notice").unionByName(notices)
        msgs.write.mode("overwrite").parquet(_batch_dir(out, "messages", batch_id))
        batch.filter(F.col("kind") == "late").write.mode("overwrite").parquet(_batch_dir(out, "late", batch_id))
        added = batch.filter(F.col("kind") == "late_cancel_penalty").groupBy(F.col("recipient_id").alias("client_id")).agg(
            (F.count("*") * F.lit(500)).alias("penalty_added")
        )
        added.write.mode("overwrite").parquet(_batch_dir(out, "penalties", batch_id))
        before = state_before(spark, f"{out}/penalty_totals", batch_id, PENALTY_TOTALS, "client_id")
        totals = added.join(before, "client_id", "left").select(
            "client_id", (F.col("penalty_added") + F.coalesce("penalty_points", F.lit(0))).alias("penalty_points")
        )
        change_state(totals, f"{out}/penalty_totals", batch_id, "client_id")
        raised = batch.filter(F.col("kind") == "ack_raise").select(
            "seq", "booking_id", F.col("recipient_id").alias("client_id")
        )
        raised.write.mode("overwrite").parquet(_batch_dir(out, "ack_raises", batch_id))
        flags = raised.groupBy("booking_id").agg(F.max_by("client_id", "seq").alias("client_id"), F.max("seq").alias("raised_by"))
        change_state(flags, f"{out}/ack_flags", batch_id, "booking_id")
        batch.unpersist()
        replayed.unpersist()

    run_until_caught_up(
        versions, handle, f"{out}/_checkpoint", state_partitions or default_state_partitions(spark)
    )
    return _read_output(spark, out, "messages", MESSAGE_SCHEMA).select(
        "seq", "kind", "booking_id", "recipient_id"
    )


# Payments ------------------------------------------------------------------

PAID_SCHEMA = "merchant_trans_id string, paid_ts timestamp, paid_seq long"
CODE_SCHEMA = "seq long, booking_id string, action string, code int"
DEPOSITS = "booking_id string, click_trans_id string, deposit_status string, deposit_paid_at timestamp"


def deposits_so_far(spark: SparkSession, out: str) -> DataFrame:
    """The deposits as the payment stream has left them, one row per booking that it changed."""
    return current_state(spark, f"{out}/deposits", DEPOSITS, "booking_id")


def stream_payments(
    spark: SparkSession, data_dir: str, out: str, secret: str, files_per_batch: int | None = None
) -> DataFrame:
    """Settle callbacks per micro-batch against the deposits paid so far.

    The state is the first paid position per booking, written per batch.
    A batch settles its callbacks as the batch job would, then any callback
    on a booking that an earlier batch has paid gets -4. After every batch
    ``deposits`` holds the current deposits.
    """
    callbacks = table_stream(spark, data_dir, "payment_callbacks", files_per_batch)
    bookings = load_bookings(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        settled = P.settle_callbacks(P.verify_callbacks(P.parse_payment_callbacks(batch), secret), bookings)
        prior = _earlier(spark, out, "paid", batch_id, PAID_SCHEMA).select(
            "merchant_trans_id", F.struct(F.col("paid_ts").alias("received_at"), F.col("paid_seq").alias("seq")).alias("_prior")
        )
        s = settled.join(prior, "merchant_trans_id", "left")
        pay = F.col("action").isin("0", "1")
        # Money already taken is never taken again, whenever the provider says that the callback was sent.
        after_prior = F.col("_prior").isNotNull()
        code = F.when(after_prior & pay & F.col("_static").isin(0, -9), F.lit(-4)).otherwise(F.col("code"))
        s = s.withColumn("code", code.cast("int")).persist()
        s.select("seq", "booking_id", "action", "code").write.mode("overwrite").parquet(
            _batch_dir(out, "codes", batch_id)
        )
        newly = (
            s.filter((F.col("code") == 0) & (F.col("action") == "1") & F.col("_prior").isNull())
            .groupBy("merchant_trans_id")
            .agg(F.min("_pos").alias("p"))
            .select("merchant_trans_id", F.col("p.received_at").alias("paid_ts"), F.col("p.seq").alias("paid_seq"))
        )
        newly.write.mode("overwrite").parquet(_batch_dir(out, "paid", batch_id))
        change_state(P.deposit_snapshot(s), f"{out}/deposits", batch_id, "booking_id")
        s.unpersist()

    run_until_caught_up(callbacks, handle, f"{out}/_checkpoint")
    return _read_output(spark, out, "codes", CODE_SCHEMA)


# Reviews -------------------------------------------------------------------

BROADCAST_SCHEMA = (
    "review_id string, recipient_id string, chat_id long, barber_name string, rating int, comment_html string"
)


def stream_review_broadcast(
    spark: SparkSession, data_dir: str, out: str, day_start: dt.datetime, day_end: dt.datetime,
    files_per_batch: int | None = None, site_url: str = "",
) -> DataFrame:
    """Broadcast reviews as they arrive, each once, and return the messages of one day's reviews.

    Reviews from ``day_start`` on are sent, those after ``day_end`` too.
    Rendered chat texts go to ``outbox``, one folder per micro-batch.
    """
    reviews = table_stream(spark, data_dir, "reviews", files_per_batch)
    barbers = read_table(spark, data_dir, "barbers")
    linked = N.linked_clients(read_table(spark, data_dir, "client_profiles"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only the ids of reviews already broadcast are kept as state, not
        # the (much larger) set of messages sent.
        done = _earlier(spark, out, "broadcast_reviews", batch_id, "id string")
        new_reviews = (
            batch.filter(F.col("created_at") >= ts_lit(day_start))
            .dropDuplicates(["id"])
            .join(done, "id", "left_anti")
            .persist()
        )
        # Messages are reviews times clients: they are worded before that, and written without a shuffle or a copy kept.
        described = N.described_reviews(new_reviews, barbers)
        worded = described.select("review_id", "author_id", *CT.review_message(site_url))
        for part, columns, said in (
            ("messages", ["barber_name", "rating", "comment_html", "created_at"], described.drop("barber_id")),
            ("outbox", ["text", "buttons"], worded),
        ):
            sent = N.send_to_all(said, linked).select("review_id", "recipient_id", "chat_id", *columns)
            sent.write.mode("overwrite").option("compression", "zstd").parquet(_batch_dir(out, part, batch_id))
        new_reviews.select("id").write.mode("overwrite").parquet(_batch_dir(out, "broadcast_reviews", batch_id))
        new_reviews.unpersist()

    run_until_caught_up(reviews, handle, f"{out}/_checkpoint")
    sent = _read_output(spark, out, "messages", f"{BROADCAST_SCHEMA}, created_at timestamp")
    return sent.filter(F.col("created_at") < ts_lit(day_end)).drop("created_at")


# New accounts and notifications -------------------------------------------

INSERT_SCHEMA = "kind string, source_id string, target string, status string"


def stream_inserts(spark: SparkSession, data_dir: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Profiles from new sign-ups and push payloads from new notifications.

    The rows to add to each profile table go to ``inserts/<table>``, payloads to ``outbox``.
    """
    subs = N.upsert_subscriptions(read_table(spark, data_dir, "commands"))
    signups = table_stream(spark, data_dir, "signups", files_per_batch)
    notes = table_stream(spark, data_dir, "notifications", files_per_batch)

    def profiles(batch: DataFrame, batch_id: int) -> None:
        rows = A.profiles_from_signups(batch).filter(F.col("profile") != "none")
        rows.select(
            F.lit("profile").alias("kind"), F.col("user_id").alias("source_id"),
            F.lit(None).cast("string").alias("target"), F.col("profile").alias("status"),
        ).write.mode("overwrite").parquet(_batch_dir(out, "profiles", batch_id))
        since = batch.select(F.col("id").alias("user_id"), "created_at")
        for table, added in new_profiles(rows.drop("created_at").join(since, "user_id")).items():
            added.write.mode("overwrite").parquet(_batch_dir(out, f"inserts/{table}", batch_id))

    def pushes(batch: DataFrame, batch_id: int) -> None:
        rows = N.push_fanout(batch, subs)
        rows.select(
            F.lit("push").alias("kind"), F.col("notification_id").alias("source_id"),
            F.col("endpoint").alias("target"), "status",
        ).write.mode("overwrite").parquet(_batch_dir(out, "pushes", batch_id))
        rows.filter(F.col("status") == "payload").select("notification_id", "endpoint", "payload").write.mode(
            "overwrite"
        ).parquet(_batch_dir(out, "outbox", batch_id))

    run_until_caught_up(signups, profiles, f"{out}/_checkpoint_signups")
    run_until_caught_up(notes, pushes, f"{out}/_checkpoint_notifications")
    return _read_output(spark, out, "profiles", INSERT_SCHEMA).unionByName(
        _read_output(spark, out, "pushes", INSERT_SCHEMA)
    )


# Reminder ticks ------------------------------------------------------------

REMINDER_SCHEMA = "tick timestamp, kind string, booking_id string, recipient_id string, recipient_role string"


def write_ticks(spark: SparkSession, path: str, day: dt.date, step_minutes: int = 10) -> str:
    """Write one day's clock ticks, one file per hour, as a stream source."""
    start = dt.datetime.combine(day, dt.time(0, 0))
    rows = [(start + dt.timedelta(minutes=step_minutes * i),) for i in range(24 * 60 // step_minutes)]
    df = spark.createDataFrame([(r[0].strftime("%Y-%m-%d %H:%M:%S"),) for r in rows], "t string").select(
        F.col("t").cast("timestamp").alias("tick"), F.hour(F.col("t").cast("timestamp")).alias("hour")
    )
    df.repartition(24, "hour").sortWithinPartitions("tick").write.mode("overwrite").parquet(path)
    return path


def stream_reminders(
    spark: SparkSession, data_dir: str, out: str, ticks_path: str,
    daily_at: dt.time = dt.time(4, 0), rebook_at: dt.time = dt.time(9, 0), files_per_batch: int | None = None,
    site_url: str = "",
) -> DataFrame:
    """Run the reminder jobs on each batch of ticks, carrying flags across batches.

    Within a batch the three-hour reminder runs over all of the batch's ticks
    at once (each booking at the first of them at which it is due). Flags,
    daily dates and stored rebook reminders written by earlier batches are
    applied before a batch runs.
    Rendered chat texts go to ``outbox``; rebook reminders are stored as
    inbox rows in ``rebooks``.
    """
    reader = spark.readStream.schema("tick timestamp, hour int")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    ticks = reader.parquet(ticks_path)
    bookings = load_bookings(spark, data_dir)
    barbers = read_table(spark, data_dir, "barbers")
    clients = read_table(spark, data_dir, "client_profiles")
    notes = read_table(spark, data_dir, "notifications")

    def handle(batch: DataFrame, batch_id: int) -> None:
        got = [r.tick for r in batch.select("tick").distinct().orderBy("tick").collect()]
        if not got:
            return
        flagged = _earlier(spark, out, "flags", batch_id, "id string, flag string")
        b = N.flag_reminded(bookings, flagged.filter(F.col("flag") == "3h").select("id"))
        due = N.due_at_ticks(b, batch).persist()
        msgs = N.upcoming_messages(due, barbers, clients).select(
            "tick", F.lit("upcoming").alias("kind"), "booking_id", "recipient_id", "recipient_role"
        )
        texts = CT.render_upcoming(due, barbers, clients, site_url).select(
            "booking_id", "recipient_role", "recipient_id", "chat_id", "text", "buttons"
        )
        flags = due.select("id", F.lit("3h").alias("flag"))
        earlier = _earlier(spark, out, "rebooks", batch_id, schemas.NOTIFICATIONS)
        stored = notes.unionByName(earlier.select(notes.columns))
        for t in got:
            if t.time() == daily_at:
                today = flagged.filter(F.col("flag") == t.date().isoformat()).select("id")
                open_today = bookings.join(today, "id", "left_anti")
                flags = flags.unionByName(N.daily_due(open_today, t).select("id", F.lit(t.date().isoformat()).alias("flag")))
                daily = N.daily_reminders(open_today, clients, t).filter(F.col("sent"))
                texts = texts.unionByName(
                    CT.render_daily(daily, clients, site_url).select(
                        "booking_id", F.lit("client").alias("recipient_role"), "recipient_id", "chat_id", "text", "buttons"
                    )
                )
                msgs = msgs.unionByName(
                    daily.select(
                        ts_lit(t).alias("tick"), F.lit("daily").alias("kind"), "booking_id",
                        F.col("client_id").alias("recipient_id"), F.lit("client").alias("recipient_role"),
                    )
                )
            if t.time() == rebook_at:
                # a batch may hold the ticks of several days; each sees what the ones before it stored
                due_rebook = N.rebook_reminders(bookings, barbers, stored, t)
                here = f"{_batch_dir(out, 'rebooks', batch_id)}/at={t:%Y%m%d%H%M}"
                N.rebook_notifications(due_rebook, t).write.mode("overwrite").parquet(here)
                stored = stored.unionByName(spark.read.schema(schemas.NOTIFICATIONS).parquet(here))
                msgs = msgs.unionByName(
                    due_rebook.select(
                        ts_lit(t).alias("tick"), F.lit("rebook").alias("kind"), "booking_id",
                        F.col("client_id").alias("recipient_id"), F.lit("client").alias("recipient_role"),
                    )
                )
        flags.write.mode("overwrite").parquet(_batch_dir(out, "flags", batch_id))
        msgs.write.mode("overwrite").parquet(_batch_dir(out, "messages", batch_id))
        texts.write.mode("overwrite").parquet(_batch_dir(out, "outbox", batch_id))
        due.unpersist()

    run_until_caught_up(ticks, handle, f"{out}/_checkpoint")
    return _read_output(spark, out, "messages", REMINDER_SCHEMA)


# Chat updates --------------------------------------------------------------

CHAT_OUT_SCHEMA = "update_id long, seq long, kind string, outcome string"
#: Neighbouring update ids whose record lies in one folder.
UPDATES_IN_RANGE = 100_000


HOLDER_SCHEMA = "chat_id long, role string, user_id string, _pos struct<received_at:timestamp,seq:bigint>"


def _latest_snapshot(spark: SparkSession, out: str, part: str, batch_id: int, schema: str) -> DataFrame:
    """The state snapshot written by the most recent earlier batch."""
    earlier = _earlier_with_batch(spark, out, part, batch_id, schema)
    last = earlier.agg(F.max("batch").alias("b")).first().b
    if last is None:
        return spark.createDataFrame([], schema)
    return earlier.filter(F.col("batch") == last).drop("batch")


def _earlier_with_batch(spark: SparkSession, out: str, part: str, batch_id: int, schema: str) -> DataFrame:
    base = f"{out}/{part}"
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("int"))
    return spark.read.parquet(base).filter(F.col("batch") < batch_id)


def stream_chat_updates(spark: SparkSession, data_dir: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Process chat updates once per update id: link chats, capture names.

    Repeats are dropped against all ids seen before, which are stored by
    range, so that a batch reads only the ranges of its own ids. The highest
    id processed is kept in ``offsets``. Each batch is
    decided against three small state tables written by earlier batches:
    the codes already used, the current holder of every linked chat (a
    snapshot rewritten per batch, bounded by the number of profiles), and
    the profiles already named. No earlier update is read again.
    """
    updates = table_stream(spark, data_dir, "chat_updates", files_per_batch)
    commands = read_table(spark, data_dir, "commands")
    barbers = read_table(spark, data_dir, "barbers")
    clients = read_table(spark, data_dir, "client_profiles")
    codes = K.issued_codes(commands)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("update_id", K.update_id_of(F.col("payload")))
        if keyed.isEmpty():
            return
        id_range = F.expr(f"update_id div {UPDATES_IN_RANGE}").alias("id_range")
        seen = _earlier(spark, out, "seen", batch_id, "update_id long, id_range long")
        done = seen.join(keyed.select(id_range).distinct(), "id_range", "left_semi").select("update_id")
        firsts = (
            keyed.filter(F.col("update_id").isNotNull())
            .join(done, "update_id", "left_anti")
            .groupBy("update_id")
            .agg(F.min_by(F.struct("seq", "received_at", "source", "payload"), "seq").alias("r"))
            .select("update_id", "r.*")
            .persist()
        )
        parsed = K.parse_chat_updates(firsts.select("seq", "received_at", "source", "payload")).persist()
        starts = parsed.filter(F.col("kind") == "start").select("seq", "update_id", "chat_id", "code", "received_at")
        used = _earlier(spark, out, "used_codes", batch_id, "code string")
        decided = K.link_starts(starts, codes, used).persist()
        batch_links = decided.filter(F.col("outcome") == "linked").select("chat_id", "role", "user_id", "_pos")
        holders = _latest_snapshot(spark, out, "holders", batch_id, HOLDER_SCHEMA)
        links = holders.unionByName(batch_links)
        named_before = _earlier(spark, out, "named", batch_id, "role string, user_id string")
        named = K.name_profiles(links, K.replies_from_parsed(parsed), barbers, clients, named_before).persist()
        result = (
            firsts.select("update_id", "seq")
            .join(parsed.select("seq", "kind"), "seq", "left")
            .join(decided.select("seq", "outcome"), "seq", "left")
            .join(named.select("seq", F.lit("named").alias("_named")), "seq", "left")
            .select(
                "update_id",
                "seq",
                F.coalesce("kind", F.lit("dropped")).alias("kind"),
                F.coalesce("outcome", "_named", F.lit("ignored")).alias("outcome"),
            )
        )
        result.write.mode("overwrite").parquet(_batch_dir(out, "processed", batch_id))
        firsts.select("update_id", id_range).write.mode("overwrite").partitionBy("id_range").parquet(
            _batch_dir(out, "seen", batch_id)
        )
        firsts.agg(F.max("update_id").alias("update_id")).write.mode("overwrite").parquet(
            _batch_dir(out, "offsets", batch_id)
        )
        decided.filter(F.col("outcome") == "linked").select("code").write.mode("overwrite").parquet(
            _batch_dir(out, "used_codes", batch_id)
        )
        K.current_holders(links).write.mode("overwrite").parquet(_batch_dir(out, "holders", batch_id))
        named.select("role", "user_id", "display_name", "seq").write.mode("overwrite").parquet(
            _batch_dir(out, "named", batch_id)
        )
        for df in (named, decided, parsed, firsts):
            df.unpersist()

    run_until_caught_up(updates, handle, f"{out}/_checkpoint")
    return _read_output(spark, out, "processed", CHAT_OUT_SCHEMA)
