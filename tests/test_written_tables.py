"""Jobs write the tables that follow from their rows, and a second run over those tables adds nothing."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from chairside.plans import bookings, linking, reports
from chairside.sources import schemas


def tables_after(folder: Path, data_dir: str, out: str) -> str:
    """A data folder that holds the tables as a job's output leaves them."""
    folder.mkdir()
    for table in schemas.TABLES:
        old, new = Path(data_dir, f"{table}.parquet"), folder / f"{table}.parquet"
        if Path(out, table).is_dir():
            new.symlink_to(Path(out, table))
        elif Path(out, "inserts", table).is_dir():
            new.mkdir()
            for k, part in enumerate([old, *Path(out, "inserts", table).glob("*.parquet")]):
                (new / f"{k}.parquet").symlink_to(part)
        else:
            new.symlink_to(old)
    return str(folder)


@pytest.mark.parametrize("job", [bookings.run_conform_bookings, bookings.run_apply_booking_versions])
def test_next_bookings_are_a_fixed_point(spark, sf_dir, tmp_path, job):
    first = job(spark, sf_dir, out=str(tmp_path / "out"))
    second = job(spark, tables_after(tmp_path / "next", sf_dir, str(tmp_path / "out")), out=str(tmp_path / "again"))
    assert first.count() == second.count() > 0
    assert first.exceptAll(second).isEmpty()


def test_profiles_follow_links_and_rosters(spark, sf_dir, tmp_path):
    links = linking.run_link_chats(spark, sf_dir, out=str(tmp_path / "links"))
    held = [spark.read.parquet(str(tmp_path / "links" / t)).filter("telegram_chat_id is not null") for t in ("barbers", "client_profiles")]
    assert sum(x.count() for x in held) == links.filter("active_at_end").count() > 0
    roster = linking.run_owner_roster(spark, sf_dir, out=str(tmp_path / "roster"))
    written = spark.read.parquet(str(tmp_path / "roster/barbers")).selectExpr("id as barber_id", "owner_id")
    assert roster.filter("changed").count() > 0
    assert written.exceptAll(roster.select("barber_id", "owner_id")).isEmpty()


def test_next_poll_starts_at_the_stored_offset(spark, sf_dir, tmp_path):
    assert not linking.run_new_chat_updates(spark, sf_dir, out=str(tmp_path / "out")).isEmpty()
    offset = spark.read.parquet(str(tmp_path / "out/poll_offset")).first().last_update_id
    assert linking.run_new_chat_updates(spark, sf_dir, offset, out=str(tmp_path / "again")).isEmpty()
    assert spark.read.parquet(str(tmp_path / "again/poll_offset")).first().last_update_id == offset


def test_findings_are_logged_once_a_date(spark, sf_dir, tmp_path):
    day, out = dt.date(2026, 2, 15), str(tmp_path / "out")
    first = reports.run_nightly_quality_audit(spark, sf_dir, day, out).count()
    assert reports.run_nightly_quality_audit(spark, sf_dir, day, out).count() == first > 0
