"""Ordered jobs give the same rows whatever the partitioning."""

from __future__ import annotations

import pytest

from chairside.plans import bookings, linking


@pytest.mark.parametrize(
    "run",
    [bookings.run_admit_bookings, linking.run_link_owners, linking.run_link_chats,
     bookings.run_complete_bookings],
)
def test_same_rows_for_any_shuffle_width(spark, sf_dir, run):
    seen = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for width in ("1", "3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            seen.append(sorted(map(tuple, run(spark, sf_dir).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert seen[0] == seen[1] == seen[2]
