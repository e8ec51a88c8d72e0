"""Booking writes of one micro-batch against the last accepted write of each booking.

A write is late when an earlier one of its booking has a later time. So the write kept at any moment is the
one with the latest time among all before it, and one window per booking compares each write with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One row per booking: its last accepted write, and every ``seq`` seen so far.
KEPT_WRITES = (
    "id string, last struct<written_at:timestamp,seq:bigint,status:string,cancelled_by:string>, seen array<bigint>"
)


def replay_writes(writes: DataFrame, kept: DataFrame) -> DataFrame:
    """New writes in ``seq`` order, each with the write kept ``before`` it; repeats of a ``seq`` are dropped."""
    in_order = Window.partitionBy("id").orderBy("seq", "write")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        writes.select("id", "seq", "op", "barber_id", "client_id", F.struct("written_at", "seq", "status", "cancelled_by").alias("write"))
        .join(kept, "id", "left")
        .withColumn("_again", F.lag("seq").over(in_order).eqNullSafe(F.col("seq")) | F.coalesce(F.array_contains("seen", F.col("seq")), F.lit(False)))
        .filter("not _again")
        .withColumn("before", F.greatest("last", F.max("write").over(earlier)))
        .select("id", "seq", "op", "barber_id", "client_id", "write", "before", "last", "seen")
    )


def kept_writes(replayed: DataFrame) -> DataFrame:
    """The state of each booking after its new writes, as ``KEPT_WRITES``."""
    new = replayed.groupBy("id").agg(
        F.max(F.greatest("write", "last")).alias("last"), F.first("seen").alias("_seen"), F.collect_list("seq").alias("_new")
    )
    return new.select("id", "last", F.concat(F.coalesce("_seen", F.array().cast("array<bigint>")), "_new").alias("seen"))


def messages_of_writes(replayed: DataFrame) -> DataFrame:
    """What each write tells whom: ``seq``, ``kind``, ``booking_id``, ``recipient_id``."""
    status, was = F.col("write.status"), F.col("before.status")
    by_client = F.col("write.cancelled_by").eqNullSafe(F.lit("client"))
    late = F.coalesce(
        F.struct("write.written_at", "write.seq") <= F.struct("before.written_at", "before.seq"), F.lit(False)
    ) & F.col("before").isNotNull()
    update = ~late & (F.col("op") == "update")
    confirmed = update & (status == "confirmed") & ~was.eqNullSafe(F.lit("confirmed"))
    cancelled = update & (status == "cancelled") & ~was.eqNullSafe(F.lit("cancelled"))
    known = F.col("client_id").isNotNull()

    def told(when: Column, kind: str, who: Column) -> Column:
        return F.when(when, F.struct(F.lit(kind).alias("kind"), who.cast("string").alias("recipient_id")))

    client, barber = F.col("client_id"), F.col("barber_id")
    messages = F.array(
        told(late, "late", F.lit(None)),
        told(~late & (F.col("op") == "insert"), "booking_inquiry", barber),
        told(confirmed | (cancelled & ~by_client), "ack_raise", client),
        told(confirmed & known, "booking_confirmed", client),
        told(cancelled & by_client, "cancellation_notice", barber),
        told(cancelled & by_client & (was == "confirmed") & known, "late_cancel_penalty", client),
        told(cancelled & ~by_client & known, "booking_cancelled_by_barber", client),
    )
    return replayed.select("seq", F.col("id").alias("booking_id"), F.inline(F.filter(messages, lambda m: m.isNotNull()))).select(
        "seq", "kind", "booking_id", "recipient_id"
    )
