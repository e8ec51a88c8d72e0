"""Reporting, quality and visibility jobs over a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chairside.operators import access as V
from chairside.operators import analytics as R
from chairside.operators import behaviour as H
from chairside.operators import quality as Q
from chairside.plans import publish
from chairside.sources.changes import booking_drift, change_records
from chairside.sources.tables import load_bookings, prepare_session, read_table

EXPORT_TIME = dt.datetime(2026, 2, 15, 9, 0, 0)
SLOT_WEEK = (dt.date(2026, 2, 16), dt.date(2026, 2, 22))

QUALITY_TABLES = [
    "bookings", "booking_versions", "services", "notifications", "barbers",
    "client_profiles", "owners", "signups", "reviews",
]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def run_available_slots(spark: SparkSession, data_dir: str, week: tuple[dt.date, dt.date] = SLOT_WEEK) -> DataFrame:
    prepare_session(spark)
    return R.available_slots(_t(spark, data_dir, "barbers"), load_bookings(spark, data_dir), week[0], week[1])


def run_available_now(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXPORT_TIME) -> DataFrame:
    prepare_session(spark)
    return R.available_now(_t(spark, data_dir, "barbers"), load_bookings(spark, data_dir), as_of)


def run_commission_owed(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return R.commission_owed(_t(spark, data_dir, "barbers"), load_bookings(spark, data_dir))


def run_owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return R.owner_rollup(_t(spark, data_dir, "barbers"), load_bookings(spark, data_dir), _t(spark, data_dir, "reviews"))


def run_owner_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return R.owner_dashboard(
        _t(spark, data_dir, "owners"), _t(spark, data_dir, "barbers"),
        load_bookings(spark, data_dir), _t(spark, data_dir, "reviews"),
    )


def run_go_live_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return R.go_live_readiness(_t(spark, data_dir, "barbers"))


def run_moderation_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return R.moderation_queues(_t(spark, data_dir, "barbers"))


def run_map_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return R.map_pins(_t(spark, data_dir, "barbers"))


def run_public_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return R.public_directory(_t(spark, data_dir, "barbers"), _t(spark, data_dir, "services"))


def run_public_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return R.public_reviews(_t(spark, data_dir, "reviews"), load_bookings(spark, data_dir))


def run_reviewable_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return R.reviewable_bookings(load_bookings(spark, data_dir), _t(spark, data_dir, "reviews"))


def run_checkin_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return R.checkin_streaks(_t(spark, data_dir, "commands"), _t(spark, data_dir, "client_profiles"))


def run_approve_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return R.approve_backlog(_t(spark, data_dir, "barbers"))


def quality_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Raw scans: the checks must see nulls before any default is filled."""
    return {t: _t(spark, data_dir, t) for t in QUALITY_TABLES}


def run_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return Q.constraint_violations(quality_tables(spark, data_dir))


def run_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return Q.dangling_references(quality_tables(spark, data_dir))


def run_unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return Q.unique_violations(quality_tables(spark, data_dir))


def run_nightly_quality_audit(
    spark: SparkSession, data_dir: str, run_date: dt.date = EXPORT_TIME.date(), out: str | None = None
) -> DataFrame:
    """Run all quality checks, and log the findings under the date of the run."""
    prepare_session(spark)
    path = f"{publish.output_folder(spark, out, 'quality-audit')}/findings"
    return publish.write_findings(Q.quality_findings(quality_tables(spark, data_dir)), path, run_date).drop("run_date")


def run_visible_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return V.visible_bookings(_t(spark, data_dir, "signups"), load_bookings(spark, data_dir), _t(spark, data_dir, "barbers"))


def run_visible_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return V.visible_notifications(_t(spark, data_dir, "signups"), _t(spark, data_dir, "notifications"))


AUDITED = ["signups", "barbers", "client_profiles", "owners", "services", "bookings", "notifications", "reviews"]


def run_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each table that every account, and a visitor, may read."""
    prepare_session(spark)
    return V.access_audit({t: _t(spark, data_dir, t) for t in AUDITED})


def run_barber_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how barbers answer booking requests."""
    prepare_session(spark)
    return H.barber_answers(change_records(_t(spark, data_dir, "booking_versions")))


def run_rebook_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether rebooking reminders bring clients back."""
    prepare_session(spark)
    return H.rebook_results(_t(spark, data_dir, "notifications"), _t(spark, data_dir, "bookings"))


def run_client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow clients by the month of their first visit."""
    prepare_session(spark)
    return H.client_retention(_t(spark, data_dir, "bookings"))


def run_booking_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the booking table against its change log."""
    prepare_session(spark)
    return booking_drift(_t(spark, data_dir, "bookings"), _t(spark, data_dir, "booking_versions"))
