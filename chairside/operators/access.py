"""Row visibility: which rows each signed-in account may read.

Each read rule is an equi-join between principals and the table, and the
rules are unioned and grouped. An OR of rules inside one join condition
would become a nested-loop join, so it is never written that way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _principals(signups: DataFrame) -> DataFrame:
    return signups.select(F.col("id").alias("user_id")).distinct()


def visible_bookings(signups: DataFrame, bookings: DataFrame, barbers: DataFrame) -> DataFrame:
    """Bookings each account sees as barber, client or the barber's owner."""
    users = _principals(signups)
    b = bookings.select(F.col("id").alias("booking_id"), "barber_id", "client_id")
    owners = barbers.filter(F.col("owner_id").isNotNull()).select(
        F.col("id").alias("barber_id"), F.col("owner_id")
    ).dropDuplicates(["barber_id", "owner_id"])
    as_barber = b.select(F.col("barber_id").alias("user_id"), "booking_id", F.lit(1).alias("r"))
    as_client = b.filter(F.col("client_id").isNotNull()).select(
        F.col("client_id").alias("user_id"), "booking_id", F.lit(2).alias("r")
    )
    as_owner = b.join(owners, "barber_id").select(F.col("owner_id").alias("user_id"), "booking_id", F.lit(4).alias("r"))
    seen = as_barber.unionByName(as_client).unionByName(as_owner).join(users, "user_id", "left_semi")
    return seen.groupBy("user_id", "booking_id").agg(
        F.max(F.col("r") == 1).alias("as_barber"),
        F.max(F.col("r") == 2).alias("as_client"),
        F.max(F.col("r") == 4).alias("as_owner"),
    )


def visible_notifications(signups: DataFrame, notifications: DataFrame) -> DataFrame:
    """Inbox rows each account sees, addressed to it as barber or client."""
    users = _principals(signups)
    n = notifications.select(F.col("id").alias("notification_id"), "barber_id", "client_id")
    as_barber = n.filter(F.col("barber_id").isNotNull()).select(
        F.col("barber_id").alias("user_id"), "notification_id", F.lit(1).alias("r")
    )
    as_client = n.filter(F.col("client_id").isNotNull()).select(
        F.col("client_id").alias("user_id"), "notification_id", F.lit(2).alias("r")
    )
    seen = as_barber.unionByName(as_client).join(users, "user_id", "left_semi")
    return seen.groupBy("user_id", "notification_id").agg(
        F.max(F.col("r") == 1).alias("as_barber"), F.max(F.col("r") == 2).alias("as_client")
    )


# Read rules per table: 'public' (anyone), 'public_if_listed', 'public_if_active'
# and 'public_if_completed' (anyone, for rows meeting the condition), 'signed_in'
# (any principal), 'admin', 'self' (the row id is the principal), 'own:<col>'
# (the column names the principal) and 'owner' (the barber's linked owner).
READ_RULES: dict[str, list[str]] = {
    "barbers": ["public_if_listed", "self", "admin", "owner"],
    "client_profiles": ["self"],
    "owners": ["self"],
    "services": ["public_if_active", "own:barber_id"],
    "portfolio_photos": ["public"],
    "payment_proofs": ["own:barber_id", "admin"],
    "platform_settings": ["signed_in"],
    "waitlist": ["admin"],
    "push_subscriptions": ["own:user_id"],
    "favorites": ["own:client_id"],
    "bookings": ["own:barber_id", "own:client_id", "owner"],
    "notifications": ["own:barber_id", "own:client_id"],
    "reviews": ["public_if_completed", "owner"],
}


def _public_condition(rule: str):
    if rule == "public":
        return F.lit(True)
    if rule == "public_if_listed":
        return F.coalesce(F.col("is_published"), F.lit(False)) & F.coalesce(F.col("is_approved"), F.lit(False))
    if rule == "public_if_completed":
        return F.coalesce(F.col("is_completed"), F.lit(False))
    if rule == "public_if_active":
        return F.coalesce(F.col("is_active"), F.lit(False))
    return None


def with_owner(rows: DataFrame, barbers: DataFrame) -> DataFrame:
    """Rows with the ``owner_id`` of their barber."""
    owners = barbers.groupBy(F.col("id").alias("barber_id")).agg(F.max("owner_id").alias("owner_id"))
    return rows.join(owners, "barber_id", "left")


def with_completion(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Reviews with ``is_completed``: whether their booking took place."""
    completed = bookings.filter("status = 'completed'").select(F.col("id").alias("booking_id"), F.lit(True).alias("is_completed"))
    return reviews.join(completed.distinct(), "booking_id", "left")


def visible_rows(table: str, rows: DataFrame, principals: DataFrame, key: str = "id") -> DataFrame:
    """Who may read which row of ``table``: ``(user_id, row_id, rule)``.

    ``principals`` holds the ``user_id`` of signed-in accounts. Rows
    that a whole class of readers may see (everyone, every signed-in account,
    every admin) appear once with a null ``user_id`` and the rule naming the
    class, instead of once per principal, so the result never grows as rows
    times principals. Each personal rule is one equi-join. Rows of a barber
    that name no owner themselves need an ``owner_id`` column, and reviews an
    ``is_completed`` one, as ``with_owner`` and ``with_completion`` add them.
    Nobody may read a table without rules.
    """
    if table not in READ_RULES:
        return rows.sparkSession.createDataFrame([], "user_id string, row_id string, rule string")
    users = principals.select(F.col("user_id").alias("_pid")).distinct()
    parts = []
    for rule in READ_RULES[table]:
        cond = _public_condition(rule)
        if cond is not None:
            parts.append(rows.filter(cond).select(
                F.lit(None).cast("string").alias("user_id"), F.col(key).cast("string").alias("row_id"), F.lit(rule).alias("rule")
            ))
        elif rule in ("signed_in", "admin"):
            parts.append(rows.select(
                F.lit(None).cast("string").alias("user_id"), F.col(key).cast("string").alias("row_id"), F.lit(rule).alias("rule")
            ))
        elif rule == "self":
            parts.append(rows.join(users, rows[key] == users["_pid"], "inner").select(
                F.col("_pid").alias("user_id"), F.col(key).cast("string").alias("row_id"), F.lit(rule).alias("rule")
            ))
        elif rule == "owner":
            linked = rows.filter(F.col("owner_id").isNotNull())
            parts.append(linked.join(users, linked["owner_id"] == users["_pid"], "inner").select(
                F.col("_pid").alias("user_id"), F.col(key).cast("string").alias("row_id"), F.lit(rule).alias("rule")
            ))
        elif rule.startswith("own:"):
            col = rule[4:]
            owned = rows.filter(F.col(col).isNotNull())
            parts.append(owned.join(users, owned[col] == users["_pid"], "inner").select(
                F.col("_pid").alias("user_id"), F.col(key).cast("string").alias("row_id"), F.lit(rule).alias("rule")
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def access_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows of each table every account, and a visitor without one, may read.

    ``tables`` holds signups, barbers, client_profiles, owners, services, bookings, notifications and reviews. Returns
    ``user_id`` (``anonymous`` for visitors), ``table_name``, ``public_rows`` and ``private_rows`` where there is a
    readable row. No account meets its rows: these are first counted by the keys that the rules look at, and each
    count goes to the distinct accounts among its keys, so that a row that several rules allow counts once.
    """
    barbers = tables["barbers"]
    owners_of = (
        barbers.filter("id is not null and owner_id is not null").groupBy(F.col("id").alias("barber_id"))
        .agg(F.collect_set("owner_id").alias("owners"))
    )
    completed = tables["bookings"].filter("status = 'completed'").select(F.col("id").alias("booking_id")).distinct()
    reviews = tables["reviews"].join(completed.withColumn("done", F.lit(True)), "booking_id", "left")
    # for each table: its rows, which of them are public, the keys of readers, and whether a barber's owner reads too
    rules = {
        "barbers": (barbers, "is_published and is_approved", ["id", "owner_id"], False),
        "client_profiles": (tables["client_profiles"], "false", ["id"], False),
        "owners": (tables["owners"], "false", ["id"], False),
        "services": (tables["services"], "is_active", ["barber_id"], False),
        "bookings": (tables["bookings"], "false", ["barber_id", "client_id"], True),
        "notifications": (tables["notifications"], "false", ["barber_id", "client_id"], False),
        "reviews": (reviews, "done", [], True),
    }
    counts, public = [], []
    for name, (rows, condition, keys, by_owner) in rules.items():
        grouped = rows.groupBy(
            F.coalesce(F.expr(condition), F.lit(False)).alias("open"), *dict.fromkeys([*keys, *["barber_id"] * by_owner])
        ).agg(F.count("*").alias("n"))
        public.append(grouped.filter("open").agg(F.sum("n").alias("public_rows")).withColumn("table_name", F.lit(name)))
        hidden = grouped.filter("not open")
        hidden = hidden.join(owners_of, "barber_id", "left") if by_owner else hidden.withColumn("owners", F.array().cast("array<string>"))
        readers = F.array_union(F.array(*keys).cast("array<string>"), F.coalesce("owners", F.array().cast("array<string>")))
        counts.append(
            hidden.select(F.explode(F.array_compact(readers)).alias("user_id"), "n").groupBy("user_id")
            .agg(F.sum("n").alias("private_rows")).withColumn("table_name", F.lit(name))
        )
    users = _principals(tables["signups"])
    private = reduce(DataFrame.unionByName, counts).join(users, "user_id", "left_semi")
    shown = reduce(DataFrame.unionByName, public).filter("public_rows > 0")  # one row per table at most
    visitors = users.unionByName(users.sparkSession.createDataFrame([("anonymous",)], "user_id string"))
    both = visitors.crossJoin(F.broadcast(shown)).unionByName(private, allowMissingColumns=True)
    return both.groupBy("user_id", "table_name").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("public_rows", "private_rows"))
    )
