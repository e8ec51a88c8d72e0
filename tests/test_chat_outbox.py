"""One day's chat messages against the jobs that choose them, and read rules against the audit of them."""

from __future__ import annotations

import datetime as dt
import html
from collections import Counter
from pathlib import Path

from chairside.operators.access import access_audit, visible_rows, with_completion, with_owner
from chairside.plans import reports
from chairside.sources.tables import read_table
from chairside.streaming import jobs


def test_visible_rows_add_up_to_the_audit(spark, sf_dir):
    tables = {t: read_table(spark, sf_dir, t) for t in reports.AUDITED}
    users = tables["signups"].selectExpr("id user_id")
    owned = {t: with_owner(tables[t], tables["barbers"]) for t in ("bookings", "reviews")}
    rows = {**tables, "bookings": owned["bookings"], "reviews": with_completion(owned["reviews"], tables["bookings"])}
    audit = {(r.user_id, r.table_name): r.private_rows for r in access_audit(tables).collect() if r.private_rows}
    for table in ("bookings", "notifications", "reviews", "services"):
        seen = visible_rows(table, rows[table], users)
        hidden = seen.filter("user_id is not null").join(seen.filter("user_id is null").select("row_id"), "row_id", "left_anti")
        counts = Counter(r.user_id for r in hidden.select("user_id", "row_id").distinct().collect())
        assert counts == {u: n for (u, t), n in audit.items() if t == table}
    assert visible_rows("secrets", tables["owners"], users).isEmpty()


def _size(folder: str) -> int:
    return sum(f.stat().st_size for f in Path(folder).rglob("*.parquet"))
