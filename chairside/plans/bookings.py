"""Booking lifecycle jobs over a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.expressions import local_when_text
from chairside.operators import bookings as B
from chairside.plans import publish
from chairside.sources import changes as C
from chairside.sources.tables import load_bookings, prepare_session, read_table
from chairside.sources.versions import change_rows

EXPORT_TIME = dt.datetime(2026, 2, 15, 9, 0, 0)


def run_active_clients(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXPORT_TIME) -> DataFrame:
    prepare_session(spark)
    return B.active_clients(read_table(spark, data_dir, "client_profiles"), load_bookings(spark, data_dir), as_of)


def run_slot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return B.slot_conflicts(load_bookings(spark, data_dir))


def run_authorize_booking_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return B.authorize_booking_inserts(read_table(spark, data_dir, "commands"), load_bookings(spark, data_dir))


def _admitted(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Decide all requests; write the outcomes and the accepted requests as new pending bookings."""
    commands, bookings = read_table(spark, data_dir, "commands"), load_bookings(spark, data_dir)
    outcomes = publish.stored(B.admit_bookings(commands, bookings), f"{out}/outcomes")
    added = B.accepted_as_bookings(
        commands, outcomes, read_table(spark, data_dir, "client_profiles"), read_table(spark, data_dir, "services")
    )
    return outcomes, publish.insert_into(bookings, added, out, "bookings")


def run_admit_bookings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Admit requests in order; accepted ones are written as bookings to append."""
    prepare_session(spark)
    return _admitted(spark, data_dir, publish.output_folder(spark, out, "admit-bookings"))[0]


def run_snapshot_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return B.snapshot_bookings(
        B.book_requests(read_table(spark, data_dir, "commands")),
        read_table(spark, data_dir, "client_profiles"),
        read_table(spark, data_dir, "services"),
    )


def run_booking_intake(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Admit requests in order, copy their details, and word the inquiry.

    Writes the new bookings and one inbox row for the barber of each.
    """
    prepare_session(spark)
    out = publish.output_folder(spark, out, "booking-intake")
    outcomes, added = _admitted(spark, data_dir, out)
    asked = added.select(
        F.col("id").alias("booking_id"), "barber_id", "service_label",
        local_when_text(F.col("start_time")).alias("when_text"), "created_at",
    )
    publish.insert_into(
        read_table(spark, data_dir, "notifications"),
        publish.inbox_rows(asked, "booking_inquiry", "barber_id"), out, "notifications",
    )
    snap = B.snapshot_bookings(
        B.book_requests(read_table(spark, data_dir, "commands")),
        read_table(spark, data_dir, "client_profiles"),
        read_table(spark, data_dir, "services"),
    )
    return snap.join(outcomes.filter(F.col("accepted")).select("seq"), "seq", "left_semi").select(
        "seq", "barber_id", "client_id", "start_time", "client_name", "service_key",
        "service_label", "service_price", local_when_text(F.col("start_time")).alias("when_text"),
    )


def _apply_marks(spark: SparkSession, data_dir: str, marks: DataFrame, status: str, out: str) -> None:
    """Write the next version of the bookings; only files that hold a marked one are written anew."""
    hit = marks.filter("outcome = 'ok'").select("booking_id")
    change_rows(spark, data_dir, "bookings", hit, lambda rows: B.with_marks(rows, marks, status), f"{out}/bookings")


def run_complete_bookings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Settle completions and write the bookings with their new status, price, time and commission."""
    prepare_session(spark)
    out = publish.output_folder(spark, out, "complete-bookings")
    bookings = load_bookings(spark, data_dir)
    marks = publish.stored(
        B.complete_bookings(read_table(spark, data_dir, "commands"), bookings, read_table(spark, data_dir, "barbers")),
        f"{out}/result",
    )
    _apply_marks(spark, data_dir, marks, "completed", out)
    return marks


def run_mark_no_shows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Settle no-show marks and write the bookings with their new status."""
    prepare_session(spark)
    out = publish.output_folder(spark, out, "mark-no-shows")
    bookings = load_bookings(spark, data_dir)
    marks = publish.stored(B.mark_no_shows(read_table(spark, data_dir, "commands"), bookings), f"{out}/result")
    _apply_marks(spark, data_dir, marks, "no_show", out)
    return marks


def run_penalty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    no_shows = B.mark_no_shows(read_table(spark, data_dir, "commands"), load_bookings(spark, data_dir))
    return B.penalty_totals(
        read_table(spark, data_dir, "client_profiles"),
        C.change_records(read_table(spark, data_dir, "booking_versions")),
        no_shows,
    )


def run_pending_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return B.pending_acknowledgements(
        C.change_records(read_table(spark, data_dir, "booking_versions")),
        read_table(spark, data_dir, "commands"),
        load_bookings(spark, data_dir),
    )


def run_assign_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return B.assign_deposits(C.change_records(read_table(spark, data_dir, "booking_versions")))


def run_deposit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return B.deposit_outcomes(C.change_records(read_table(spark, data_dir, "booking_versions")))


def run_booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return C.booking_changes(read_table(spark, data_dir, "booking_versions"))


def run_conform_bookings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the bookings as declared, and return them."""
    prepare_session(spark)
    return publish.stored(load_bookings(spark, data_dir), f"{publish.output_folder(spark, out, 'conform-bookings')}/bookings")


def run_apply_booking_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the next booking snapshot from the change log, and return it."""
    prepare_session(spark)
    following = C.apply_booking_versions(
        read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "booking_versions")
    )
    return publish.stored(following, f"{publish.output_folder(spark, out, 'apply-versions')}/bookings")


def run_insert_missing_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return C.insert_missing_bookings(read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "booking_versions"))
