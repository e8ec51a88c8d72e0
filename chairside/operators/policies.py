"""Write rules, profile-update guards, stored-object access, waitlist, proofs.

These rules decide, for batches of requests, what the marketplace would
have allowed, reverted or admitted. Every rule is a column expression or an
equi-join; ordered rules (repeated profile edits, first-come admission on
two keys, proofs against accrued commission) use running window aggregates
or rounds, never pairs of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.prefix import prefix_max_before, prefix_sum_before

# Stored-object buckets: public barber media, private proof screenshots.
MEDIA_BUCKET = "barber-media"
PAYMENT_PROOF_BUCKET = "payment-proofs"
DEPOSIT_PROOF_BUCKET = "deposit-proofs"

# Write rules per table and operation. 'self': the row is the actor's own
# profile; 'own:<col>': the row's <col> is the actor; 'admin'; 'anyone';
# 'booking_insert': a client's own booking or a barber's own walk-in.
WRITE_RULES: dict[str, dict[str, list[str]]] = {
    "barbers": {"insert": ["self"], "update": ["self", "admin"]},
    "client_profiles": {"insert": ["self"], "update": ["self"]},
    "owners": {"update": ["self"]},
    "bookings": {"insert": ["booking_insert"], "update": ["own:barber_id"]},
    "services": {"insert": ["own:barber_id"], "update": ["own:barber_id"], "delete": ["own:barber_id"]},
    "portfolio_photos": {"insert": ["own:barber_id"], "update": ["own:barber_id"], "delete": ["own:barber_id"]},
    "payment_proofs": {"insert": ["own:barber_id"], "update": ["admin"]},
    "platform_settings": {"update": ["admin"]},
    "waitlist": {"insert": ["anyone"], "delete": ["admin"]},
    "notifications": {"update": ["own:barber_id"]},
    "push_subscriptions": {
        "insert": ["own:user_id"], "update": ["own:user_id"], "delete": ["own:user_id"], "select": ["own:user_id"],
    },
}


def _rule(rule: str) -> Column:
    actor = F.col("actor_id")
    if rule == "anyone":
        return F.lit(True)
    if rule == "admin":
        return F.coalesce(F.col("is_admin"), F.lit(False))
    if rule == "self":
        return actor.isNotNull() & (F.col("row_id") == actor)
    if rule == "booking_insert":
        own_client = F.col("client_id").isNotNull() & (F.col("client_id") == actor) & ~F.coalesce(
            F.col("client_active"), F.lit(False)
        )
        walk_in = F.col("client_id").isNull() & (F.col("barber_id") == actor)
        return actor.isNotNull() & (own_client | walk_in)
    if rule.startswith("own:"):
        return actor.isNotNull() & (F.col(rule[4:]) == actor)
    raise ValueError(rule)


def authorize_writes(table: str, writes: DataFrame) -> DataFrame:
    """Label each write to ``table`` allowed or denied by the write rules.

    ``writes`` carries ``op``, ``actor_id``, ``is_admin``, ``row_id`` and the
    owner columns of the row as it would stand (the new row for inserts, the
    current row for updates and deletes), plus ``client_active`` for
    bookings. Anything without a rule is denied.
    """
    rules = WRITE_RULES.get(table, {})
    allowed = F.lit(False)
    for op, names in rules.items():
        ok = F.lit(False)
        for name in names:
            ok = ok | F.coalesce(_rule(name), F.lit(False))
        allowed = F.when(F.col("op") == op, ok).otherwise(allowed)
    return writes.withColumn("allowed", allowed)


def guard_profile_updates(barbers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply barbers' profile updates with the self-approval guards.

    ``updates`` holds ``(seq, ts, barber_id, actor_is_admin, is_approved,
    is_location_verified)``; a null new value leaves the field alone. For a
    signed-in non-admin, any change to ``is_approved`` is reverted, and
    setting ``is_location_verified`` to true is reverted; clearing it is
    allowed. Sending the value that a field has anyway changes nothing, so
    it isn't called reverted. Each update sees the result of the previous ones, so a field's
    value after an update is the value of the last update that was allowed
    to set it, else the stored value.
    """
    admin = F.coalesce(F.col("actor_is_admin"), F.lit(False))
    sets_approval = F.when(
        admin & F.col("is_approved").isNotNull(), F.struct("ts", "seq", F.col("is_approved").alias("v"))
    )
    sets_location = F.when(
        F.col("is_location_verified").isNotNull() & (admin | (F.col("is_location_verified") == F.lit(False))),
        F.struct("ts", "seq", F.col("is_location_verified").alias("v")),
    )
    start = barbers.select(
        F.col("id").alias("barber_id"),
        F.col("is_approved").alias("_a0"),
        F.col("is_location_verified").alias("_l0"),
    ).dropDuplicates(["barber_id"])
    staged = updates.withColumn("_sa", sets_approval).withColumn("_sl", sets_location)
    # The last allowed value up to each edit: a running maximum of
    # (position, value) in day chunks, then this edit's own value if later.
    staged = prefix_max_before(
        staged, ["barber_id"], ["ts", "seq"], F.date_trunc("day", F.col("ts")),
        {"_pa": F.col("_sa"), "_pl": F.col("_sl")},
    )
    applied = (
        staged.withColumn("_la", F.greatest("_pa", "_sa"))
        .withColumn("_ll", F.greatest("_pl", "_sl"))
        .join(start, "barber_id", "left")
    )
    approved = F.when(F.col("_la").isNotNull(), F.col("_la.v")).otherwise(F.col("_a0"))
    verified = F.when(F.col("_ll").isNotNull(), F.col("_ll.v")).otherwise(F.col("_l0"))
    return applied.select(
        "seq",
        "barber_id",
        approved.alias("is_approved"),
        verified.alias("is_location_verified"),
        (F.col("is_approved").isNotNull() & ~F.col("is_approved").eqNullSafe(approved)).alias("approval_reverted"),
        (F.col("is_location_verified").isNotNull() & ~F.col("is_location_verified").eqNullSafe(verified)).alias("location_reverted"),
    )


def map_pin_moves(barbers: DataFrame, moves: DataFrame) -> DataFrame:
    """Pins after location edits: moving a pin clears its verification.

    ``moves`` holds ``(barber_id, ts, seq, latitude, longitude)``. A move to a
    different place (null-safe) clears ``is_location_verified``; the last move
    per barber gives the new pin.
    """
    last = moves.groupBy("barber_id").agg(
        F.max_by(F.struct("latitude", "longitude"), F.struct("ts", "seq")).alias("m")
    )
    b = barbers.select(F.col("id").alias("barber_id"), "latitude", "longitude", "is_location_verified")
    j = b.join(last, "barber_id", "left")
    moved = F.col("m").isNotNull() & ~(
        F.col("latitude").eqNullSafe(F.col("m.latitude")) & F.col("longitude").eqNullSafe(F.col("m.longitude"))
    )
    return j.select(
        "barber_id",
        F.when(F.col("m").isNotNull(), F.col("m.latitude")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(F.col("m").isNotNull(), F.col("m.longitude")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(moved, F.lit(False)).otherwise(F.col("is_location_verified")).alias("is_location_verified"),
        moved.alias("moved"),
    )


def first_folder(name: Column) -> Column:
    """First folder of an object path; null when the path has no folder."""
    return F.when(F.instr(name, "/") > 0, F.substring_index(name, "/", 1))


def authorize_objects(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Read and write access to stored objects by bucket, folder and booking.

    ``requests`` holds ``(request_id, bucket_id, name, actor_id, is_admin,
    op)`` with op one of read, insert, update, delete. Media: anyone reads,
    the folder's user writes. Payment proofs: the folder's user uploads and
    reads, an admin reads. Deposit proofs: the folder's user uploads and
    reads, and the barber of the booking whose proof path is this object
    reads. The booking rule is an equi-join on ``(path, barber)``.
    """
    proof_readers = bookings.filter(F.col("deposit_proof_path").isNotNull()).select(
        F.col("deposit_proof_path").alias("name"), F.col("barber_id").alias("actor_id"), F.lit(True).alias("_barber")
    ).dropDuplicates(["name", "actor_id"])
    r = requests.join(proof_readers, ["name", "actor_id"], "left")
    own = F.col("actor_id").isNotNull() & (first_folder(F.col("name")) == F.col("actor_id"))
    admin = F.coalesce(F.col("is_admin"), F.lit(False))
    read = F.col("op") == "read"
    bucket = F.col("bucket_id")
    allowed = (
        F.when(bucket == MEDIA_BUCKET, read | own)
        .when(bucket == PAYMENT_PROOF_BUCKET, (F.col("op").isin("read", "insert") & own) | (read & admin))
        .when(
            bucket == DEPOSIT_PROOF_BUCKET,
            (F.col("op").isin("read", "insert") & own) | (read & F.col("_barber").isNotNull()),
        )
        .otherwise(F.lit(False))
    )
    return r.select("request_id", "bucket_id", "name", "actor_id", "op", F.coalesce(allowed, F.lit(False)).alias("allowed"))


def admit_first_per_two_keys(df: DataFrame, key_a: str, key_b: str, order: list[str]) -> DataFrame:
    """Admit rows in ``order``, each unless an earlier admitted row shares a key.

    A rejected row holds neither key, so two successive dedups would be
    wrong. Rows are settled in rounds: the undecided rows that come first
    under both of their keys are admitted, and all that share a key with one
    of them are rejected. Neither kind is looked at again. Finding the first
    row of a key combines before the shuffle, so no task sorts the rows of a
    frequent key. Null keys never collide; of rows alike in ``order`` any one
    comes first. Adds ``admitted``.
    """
    base = df.withColumn("_rid", F.monotonically_increasing_id()).checkpoint()

    def key(name: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.concat(F.lit("#"), F.col("_rid").cast("string")))

    undecided = base.select("_rid", F.struct(*order, "_rid").alias("_pos"), key(key_a).alias("_ka"), key(key_b).alias("_kb"))
    rounds = []
    while not undecided.isEmpty():
        first = undecided
        for k in ("_ka", "_kb"):
            holders = undecided.groupBy(k).agg(F.min("_pos").alias("_first"))
            first = first.join(holders.select(k, F.col("_first._rid").alias("_rid")), [k, "_rid"], "left_semi")
        first = first.select("_rid", "_ka", "_kb").checkpoint()
        rounds.append(first.select("_rid", F.lit(True).alias("admitted")))
        undecided = undecided.join(first, "_ka", "left_anti").join(first, "_kb", "left_anti").checkpoint()
    if not rounds:
        return df.withColumn("admitted", F.lit(False))
    return base.join(reduce(DataFrame.unionByName, rounds), "_rid", "left").select(
        *df.columns, F.coalesce(F.col("admitted"), F.lit(False)).alias("admitted")
    )


def clean_waitlist(entries: DataFrame) -> DataFrame:
    """Fill missing waitlist names and phones, then admit first entries.

    A missing name becomes an em dash and a missing phone ``unknown-<id>``.
    Entries are admitted by creation time (then id), the first per exact
    phone and per lower-cased contact and role.
    """
    filled = entries.select(
        "id",
        F.coalesce(F.col("full_name"), F.lit("—")).alias("full_name"),
        F.coalesce(F.col("phone"), F.concat(F.lit("unknown-"), F.col("id").cast("string"))).alias("phone"),
        "contact",
        "role",
        "created_at",
        F.when(F.col("contact").isNotNull() & F.col("role").isNotNull(), F.concat_ws("\u0000", F.lower("contact"), "role")).alias(
            "_contact_role"
        ),
    )
    out = admit_first_per_two_keys(filled, "phone", "_contact_role", ["created_at", "id"])
    return out.drop("_contact_role")


def settle_proofs(proofs: DataFrame, bookings: DataFrame, barbers: DataFrame) -> DataFrame:
    """Each payment proof against the commission accrued since the last approval.

    ``proofs`` holds ``(id, barber_id, amount, status, created_at)``. The
    window for a proof runs from the barber's previous approved proof (or
    ``last_settled_at`` when there is none; all time when that is null too)
    to the proof's own time. Accrued commission is a difference of one
    running sum per barber over completions and proofs in time order, so no
    booking is paired with a proof. An approved proof settles: the barber's
    new ``last_settled_at`` is its time.
    """
    done = bookings.filter((F.col("status") == "completed") & F.col("completed_at").isNotNull()).select(
        "barber_id", F.col("completed_at").alias("at"), F.lit(0).alias("_k"),
        F.coalesce("commission_amount", F.lit(0)).cast("long").alias("fee"),
        F.lit(None).cast("string").alias("proof_id"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("decimal(18,2)").alias("amount"),
    )
    p = proofs.select(
        "barber_id", F.col("created_at").alias("at"), F.lit(1).alias("_k"), F.lit(0).cast("long").alias("fee"),
        F.col("id").alias("proof_id"), "status", F.col("amount").cast("decimal(18,2)").alias("amount"),
    )
    # Running sums per barber, counted in day chunks: a barber with a large
    # share of all bookings is never sorted in one task.
    order = ["at", "_k", "proof_id"]
    day = F.date_trunc("day", F.col("at"))
    ev = prefix_sum_before(done.unionByName(p), ["barber_id"], order, day, {"_before": F.col("fee")})
    ev = ev.withColumn("_cum", F.col("_before") + F.col("fee"))
    approved = F.when(
        (F.col("_k") == 1) & (F.col("status") == "approved"), F.struct("at", "_k", "proof_id", "_cum")
    )
    ev = prefix_max_before(ev, ["barber_id"], order, day, {"_prev": approved})
    settled = barbers.select(F.col("id").alias("barber_id"), "last_settled_at")
    before = done.join(settled, "barber_id").filter(
        F.col("last_settled_at").isNotNull() & (F.col("at") <= F.col("last_settled_at"))
    ).groupBy("barber_id").agg(F.sum("fee").alias("_settled_cum"))
    out = ev.filter(F.col("_k") == 1).join(before, "barber_id", "left").join(settled, "barber_id", "left")
    base_cum = F.when(F.col("_prev").isNotNull(), F.col("_prev._cum")).otherwise(F.coalesce("_settled_cum", F.lit(0)))
    accrued = (F.col("_cum") - base_cum).cast("long")
    return out.select(
        "proof_id", "barber_id", F.col("at").alias("created_at"), "status", "amount",
        F.when(F.col("_prev").isNotNull(), F.col("_prev.at")).otherwise(F.col("last_settled_at")).alias("since"),
        accrued.alias("accrued"),
        (F.col("amount") == accrued.cast("decimal(18,2)")).alias("matches"),
        (F.col("status") == "approved").alias("settles"),
    )
