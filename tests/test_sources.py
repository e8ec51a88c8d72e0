"""Declared reads, defaults for older files, keyed patches and deletes.

The rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from chairside.sources import schemas
from chairside.sources.tables import conform_table, read_table

T = dt.datetime


def test_older_file_gets_defaults(spark, tmp_path):
    old = spark.createDataFrame([("b1", "Ali", ""), ("b2", "Vali", "1")], "id string, full_name string, phone string")
    path = str(tmp_path / "barbers")
    old.write.parquet(path)
    df = conform_table(spark.read.schema(schemas.BARBERS).parquet(path), "barbers")
    r = df.filter("id = 'b1'").first()
    assert df.columns == [f.name for f in schemas.BARBERS.fields]
    assert (r.work_start, r.work_end, r.slot_duration_minutes, r.auto_reminder_days) == (540, 1200, 30, 21)
    assert r.specialties == [] and r.work_days == [] and r.is_approved is True and r.is_rejected is False
    assert r.owner_id is None


def test_declared_schema_keeps_types(spark, sf_dir):
    df = read_table(spark, sf_dir, "bookings")
    assert df.schema == schemas.BOOKINGS


def test_latest_notifications_overall_and_by_type(spark, sf_dir):
    from chairside.operators import notifications as N

    notes = read_table(spark, sf_dir, "notifications")
    top = N.latest_notifications(notes, 3, per_recipient=False).collect()
    assert [r.rank for r in top] == [1, 2, 3]
    typed = N.latest_notifications(notes, 2, type_filter="rebook_reminder").collect()
    assert typed and all(r.type == "rebook_reminder" and r.rank <= 2 for r in typed)


def test_work_dir_follows_the_session_setting(spark):
    from chairside.sources.tables import fresh_path, work_dir

    base = work_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(base.rstrip("/"))
