"""Publishing steps: turn job results into the next state of the tables.

Each function returns the rows to write, or writes them to a folder it is
given. Nothing that lies there is replaced: tables go to new folders, and
logs (findings, poll offsets) only gain rows that they lack.

A job's output folder holds ``result`` (the rows that the job returns), each
changed table whole under its own name, and rows to append to a table under
``inserts/<table>``, so that adding a few rows never rewrites a large table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.sources.tables import conform_table, fresh_path, path_exists, write_table


def output_folder(spark: SparkSession, out: str | None, job: str) -> str:
    """The folder a job writes to: the one it is given, or a new one in the shared work folder."""
    return out or fresh_path(spark, job)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder and go on from the files, so that they are computed once."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path))


def insert_into(present: DataFrame, rows: DataFrame, out: str, table: str) -> DataFrame:
    """Write those rows whose id the table lacks, in the table's columns, and return them."""
    fresh = conform_table(rows, table).dropDuplicates(["id"]).join(present.select("id"), "id", "left_anti")
    return stored(fresh, f"{out}/inserts/{table}")


def inbox_rows(rows: DataFrame, kind: str | Column, recipient: str, message: str | None = None) -> DataFrame:
    """Inbox notifications for job rows, with ids that a rerun reproduces.

    ``rows`` carries ``booking_id``, the recipient column, ``created_at``
    and, when present, ``when_text`` and ``service_label`` for the message.
    The id is a hash of kind, booking, creation time and, when present, ``seq``.
    """
    text = F.lit(message) if message is not None else F.concat_ws(
        " ", *[F.col(c) for c in ("service_label", "when_text") if c in rows.columns]
    )
    role_is_barber = recipient == "barber_id"
    source = [F.col("seq").cast("string")] if "seq" in rows.columns else []
    return rows.select(
        F.sha2(F.concat_ws("|", F.lit(kind), "booking_id", F.col("created_at").cast("string"), *source), 256).alias("id"),
        (F.lit(None).cast("string") if role_is_barber else F.col(recipient)).alias("client_id"),
        (F.col(recipient) if role_is_barber else F.lit(None).cast("string")).alias("barber_id"),
        F.lit(kind).alias("type"),
        F.col("booking_id").alias("related_booking_id"),
        text.alias("message"),
        F.lit(False).alias("is_read"),
        "created_at",
    )


def add_notifications(notifications: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Insert inbox rows whose id is not there yet."""
    fresh = new_rows.dropDuplicates(["id"]).join(notifications.select("id"), "id", "left_anti")
    return notifications.unionByName(fresh.select(*notifications.columns))


PROFILE_TABLES = {"barber": "barbers", "client": "client_profiles", "owner": "owners"}


def new_profiles(created: DataFrame, at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Rows for each profile table from the columns of ``profiles_from_signups``.

    They are stamped with ``at``, or with a ``created_at`` of their own.
    """
    stamp = F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp") if at else F.col("created_at")
    base = created.withColumnRenamed("user_id", "id").withColumn("created_at", stamp).withColumn("updated_at", stamp)
    return {table: conform_table(base.filter(F.col("profile") == kind), table) for kind, table in PROFILE_TABLES.items()}


def insert_profiles(
    created: DataFrame, barbers: DataFrame, clients: DataFrame, owners: DataFrame, at: dt.datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert backfilled or repaired profiles into their tables; existing ids stay."""
    rows = new_profiles(created, at)

    def add(present: DataFrame, table: str) -> DataFrame:
        return present.unionByName(rows[table].join(present.select("id"), "id", "left_anti"))

    return add(barbers, "barbers"), add(clients, "client_profiles"), add(owners, "owners")


def store_poll_offset(spark: SparkSession, kept: DataFrame, state_path: str, previous: int) -> int:
    """Store the new high-water mark after a batch; an empty batch keeps the old one.

    Returns the offset now stored, the largest in the state: each batch adds one row.
    """
    top = kept.agg(F.max("new_offset").alias("o")).first().o
    offset = previous if top is None else int(top)
    if top is not None or not path_exists(spark, state_path):
        spark.createDataFrame([(1, offset)], "id short, last_update_id long").write.mode("append").parquet(
            state_path
        )
    return offset


def write_findings(findings: DataFrame, path: str, run_date: dt.date) -> DataFrame:
    """Add the audit findings of a date to the log, but for those it has for that date; returns them all."""
    spark = findings.sparkSession
    dated = findings.withColumn("run_date", F.lit(run_date.isoformat()).cast("date"))
    if path_exists(spark, path):
        dated = dated.join(spark.read.schema(dated.schema).parquet(path), dated.columns, "left_anti").select(dated.columns)
    dated.write.mode("append").partitionBy("run_date").parquet(path)
    return spark.read.schema(dated.schema).parquet(path).filter(F.col("run_date") == F.lit(run_date))


def apply_owner_roster(barbers: DataFrame, roster: DataFrame) -> DataFrame:
    """Barbers with the owner each has after the link and unlink requests."""
    r = roster.select(F.col("barber_id").alias("id"), F.col("owner_id").alias("_owner"), "changed")
    j = barbers.join(r, "id", "left")
    return j.withColumn(
        "owner_id", F.when(F.coalesce(F.col("changed"), F.lit(False)), F.col("_owner")).otherwise(F.col("owner_id"))
    ).select(*barbers.columns)


def apply_deposit_snapshot(bookings: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Bookings with the transaction ids, paid status and times of settled callbacks."""
    s = snapshot.select(
        F.col("booking_id").alias("id"),
        F.col("click_trans_id").alias("_tx"),
        F.col("deposit_status").alias("_st"),
        F.col("deposit_paid_at").alias("_paid"),
    )
    j = bookings.join(s, "id", "left")
    hit = F.col("_tx").isNotNull() | F.col("_st").isNotNull()
    return j.select(
        *[
            F.when(hit, F.col("_tx")).otherwise(F.col(c)).alias(c) if c == "click_trans_id"
            else F.when(hit, F.col("_st")).otherwise(F.col(c)).alias(c) if c == "deposit_status"
            else F.when(hit, F.col("_paid")).otherwise(F.col(c)).alias(c) if c == "deposit_paid_at"
            else F.col(c)
            for c in bookings.columns
        ]
    )


def publish_reconciliation(raw: DataFrame, settled: DataFrame, deposits: DataFrame, out: str) -> None:
    """Quarantine unparsable bodies, keep every callback's code, write deposits."""
    bad = settled.filter(~F.col("parsed")).select("seq")
    write_table(raw.join(bad, "seq", "left_semi"), f"{out}/quarantine")
    write_table(settled.select("seq", "booking_id", "action", "code"), f"{out}/codes")
    write_table(deposits, f"{out}/deposits")
