"""Data-quality checks: broken rules, dangling references, repeated keys.

Each table is scanned once for what it breaks: a row leaves the scan as one
tagged entry per broken rule, reference and unique key. A second scan of the
tables that others refer to, or that have unique keys, gathers all known keys.
Entries and known keys meet in a single join, whatever the number of checks.
Findings carry the row's first column as text so they can be joined back to
the row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from chairside.sources.schemas import BOOKING_STATUSES, DEPOSIT_STATUSES, FIXED_SERVICE_KEYS

def _not_null(*cols: str) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in cols]


def _booking_rules() -> list[tuple[str, Column]]:
    return [
        ("status", ~F.col("status").isin(BOOKING_STATUSES)),
        ("deposit_status", ~F.col("deposit_status").isin(DEPOSIT_STATUSES)),
        *_not_null("barber_id", "client_name", "start_time", "status", "deposit_status"),
    ]


def table_rules() -> dict[str, list[tuple[str, Column]]]:
    """Rule name and failing condition per table; a CHECK that is null passes."""
    one_recipient = F.col("client_id").isNull() == F.col("barber_id").isNull()
    key_ok = F.col("service_key").isin(FIXED_SERVICE_KEYS) | F.col("service_key").like("custom_%")
    return {
        "bookings": _booking_rules(),
        "booking_versions": _booking_rules(),
        "services": [("service_key", ~key_ok), *_not_null("barber_id", "service_key", "duration_minutes")],
        "notifications": [("one_recipient", one_recipient)],
        "barbers": _not_null("full_name", "phone"),
        "client_profiles": _not_null("full_name"),
        "owners": _not_null("full_name"),
    }


def broken_rules(df: DataFrame, table: str) -> Column:
    """Array of the rule names a row breaks (empty when none)."""
    rules = table_rules()[table]
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row, broken rule); repeated rows count once."""
    return _findings(tables, "constraint").select("table_name", "row_id", F.col("detail").alias("rule")).distinct()


# Foreign-key edges: (child table, child column, parent table, parent column).
EDGES = [
    ("bookings", "barber_id", "barbers", "id"),
    ("bookings", "client_id", "client_profiles", "id"),
    ("services", "barber_id", "barbers", "id"),
    ("barbers", "owner_id", "owners", "id"),
    ("barbers", "id", "signups", "id"),
    ("client_profiles", "id", "signups", "id"),
    ("owners", "id", "signups", "id"),
    ("notifications", "client_id", "client_profiles", "id"),
    ("notifications", "barber_id", "barbers", "id"),
    ("reviews", "client_id", "client_profiles", "id"),
    ("reviews", "barber_id", "barbers", "id"),
    ("reviews", "booking_id", "bookings", "id"),
]


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference names no parent row."""
    return _findings(tables, "reference").select(
        F.col("detail").alias("edge"), "row_id", F.col("key")[0].alias("missing_value")
    ).distinct()


# Unique keys: name -> (table, key columns, statuses the key applies to, or None for all rows).
UNIQUE_KEYS = {
    "barbers.telegram_chat_id": ("barbers", ["telegram_chat_id"], None),
    "client_profiles.telegram_chat_id": ("client_profiles", ["telegram_chat_id"], None),
    "barbers.owner_link_code": ("barbers", ["owner_link_code"], None),
    "services.barber_service": ("services", ["barber_id", "service_key"], None),
    "bookings.active_slot": ("bookings", ["barber_id", "start_time"], ["pending", "confirmed"]),
}


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that repeat a unique key, with the earliest-created row kept."""
    return _findings(tables, "unique").select(F.col("detail").alias("key_name"), "row_id", "kept_id").distinct()


def quality_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """All findings in one table: check, table, row and detail."""
    return _findings(tables, "constraint", "reference", "unique").select("check", "table_name", "row_id", "detail").distinct()


def _key(df: DataFrame, cols: list[str]) -> Column:
    """Columns of any type as one comparable key; times as microseconds, which no time zone makes ambiguous."""
    times = {f.name for f in df.schema if isinstance(f.dataType, TimestampType)}
    return F.array(*[(F.unix_micros(c) if c in times else F.col(c)).cast("string") for c in cols])


def _unique_keys(df: DataFrame, table: str) -> list[tuple[str, Column, Column]]:
    """Name, key and whether a row takes part, for each unique key of a table."""
    out = []
    for name, (owner, cols, where) in UNIQUE_KEYS.items():
        if owner == table:
            applies = reduce(Column.__and__, [F.col(c).isNotNull() for c in cols])
            out.append((name, _key(df, cols), applies if where is None else applies & F.col("status").isin(where)))
    return out


def _entries(df: DataFrame, table: str, checks: tuple[str, ...]) -> DataFrame | None:
    """What has to be judged about a table's rows: one row for each broken rule, reference and unique key."""

    def entry(check: str, detail: Column, keys: str, key: Column, row_id: Column) -> Column:
        return F.struct(
            F.lit(check).alias("check"), detail.alias("detail"), F.lit(keys).alias("keys"), key.alias("key"),
            row_id.cast("string").alias("row_id"),
        )

    found = []
    if "constraint" in checks and table in table_rules():
        # Nothing to look up: the row's own id as key spreads these over the join's tasks.
        row_id = F.col(df.columns[0])
        found.append(F.transform(
            broken_rules(df, table), lambda rule: entry("constraint", rule, "", F.array(row_id.cast("string")), row_id)
        ))
    keyed = []
    if "reference" in checks:
        keyed += [
            F.when(F.col(col).isNotNull(), entry("reference", F.lit(f"{table}.{col}"), f"{parent}.{pcol}", _key(df, [col]), F.col("id")))
            for child, col, parent, pcol in EDGES if child == table
        ]
    if "unique" in checks:
        keyed += [
            F.when(applies, entry("unique", F.lit(name), name, key, F.col("id"))) for name, key, applies in _unique_keys(df, table)
        ]
    if keyed:
        found.append(F.array_compact(F.array(*keyed)))
    return df.select(F.lit(table).alias("table_name"), F.inline(F.concat(*found))) if found else None


def _known_keys(df: DataFrame, table: str, checks: tuple[str, ...]) -> DataFrame | None:
    """The keys that others may refer to, and the unique keys with the row that holds each first."""

    def known(keys: str, key: Column, unique: bool) -> Column:
        order = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "id") if unique else F.lit(None)
        return F.struct(
            F.lit(keys).alias("keys"), key.alias("key"), F.lit(unique).alias("unique"),
            order.cast("struct<undated: boolean, created_at: timestamp, id: string>").alias("held"),
        )

    found = []
    if "reference" in checks:
        columns = sorted({pcol for _, _, parent, pcol in EDGES if parent == table})
        found += [F.when(F.col(c).isNotNull(), known(f"{table}.{c}", _key(df, [c]), False)) for c in columns]
    if "unique" in checks:
        found += [F.when(applies, known(name, key, True)) for name, key, applies in _unique_keys(df, table)]
    return df.select(F.inline(F.array_compact(F.array(*found)))) if found else None


def _findings(tables: dict[str, DataFrame], *checks: str) -> DataFrame:
    """Broken rules, references without a parent, and rows that repeat a unique key held by an earlier row."""
    entries = [x for name, df in tables.items() if (x := _entries(df, name, checks)) is not None]
    known = [x for name, df in tables.items() if (x := _known_keys(df, name, checks)) is not None]
    judged = reduce(DataFrame.unionByName, entries)
    if not known:
        return judged
    # Counts and first holders combine before the shuffle, so a key that most rows share costs one row a task.
    keys = (
        reduce(DataFrame.unionByName, known).groupBy("keys", "key")
        .agg(F.count("*").alias("rows"), F.min("held").alias("held"), F.first("unique").alias("unique"))
        .filter(~F.col("unique") | (F.col("rows") > 1))
        .select("keys", "key", "rows", F.col("held.id").alias("kept_id"))
    )
    return judged.join(keys, ["keys", "key"], "left").filter(
        (F.col("check") == "constraint")
        | ((F.col("check") == "reference") & F.col("rows").isNull())
        | ((F.col("check") == "unique") & (F.col("row_id") != F.col("kept_id")))
    )


def quarantine_split(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split a table into clean rows and bad rows carrying their broken rules."""
    if table not in table_rules():
        return df, df.limit(0).withColumn("broken_rules", F.array().cast("array<string>"))
    flagged = df.withColumn("broken_rules", broken_rules(df, table))
    bad = flagged.filter(F.size("broken_rules") > 0)
    good = flagged.filter(F.size("broken_rules") == 0).drop("broken_rules")
    return good, bad
