"""Owner links: replay link and unlink requests per barber, in order.

A barber's owner changes only when a link arrives while it has no owner, or
when its current owner unlinks it. So every request that could change the
owner has one successor: after a link the next unlink by the same owner, after
an unlink the next link by anyone. The changes that happen are the path from
the starting owner through these pointers. It is followed by doubling: each
round goes as far again as all rounds before it, for all barbers at once, so a
thousand changes of one barber take ten rounds.
The owner before each request is then read off the change markers with a
running maximum over the barber's events, computed in day chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.prefix import prefix_max_before


def owner_events(commands: DataFrame, barbers: DataFrame, owners: DataFrame) -> DataFrame:
    """Link and unlink requests with their barber, kind and authorisation.

    A link names its barber by code: spaces trimmed at both ends, upper-cased
    and matched exactly. An actor that is null or not an owner is refused.
    """
    codes = (
        barbers.filter(F.col("owner_link_code").isNotNull())
        .groupBy(F.col("owner_link_code").alias("_code"))
        .agg(F.min("id").alias("_matched"))
    )
    own = owners.select(F.col("id").alias("actor_id")).distinct().withColumn("_is_owner", F.lit(True))
    cmds = commands.filter(F.col("action").isin("link_owner", "unlink_owner")).select(
        "seq", "ts", "actor_id", "action", "barber_id",
        F.upper(F.regexp_replace(F.col("code"), r"^ +| +$", "")).alias("_code"),
    )
    ev = cmds.join(codes, "_code", "left").join(own, "actor_id", "left")
    barber = F.when(F.col("action") == "link_owner", F.col("_matched")).otherwise(F.col("barber_id"))
    return ev.select(
        "seq", "ts", "actor_id",
        F.when(F.col("action") == "link_owner", F.lit("L")).otherwise(F.lit("U")).alias("kind"),
        barber.alias("barber_id"),
        (F.col("actor_id").isNotNull() & F.col("_is_owner").isNotNull()).alias("authorised"),
    )


def owner_changes(events: DataFrame, barbers: DataFrame) -> DataFrame:
    """Every change of owner per barber: ``(barber_id, ts, seq, owner_id)``.

    The starting owner is a marker with null position, which sorts first.
    """
    live = events.filter(F.col("authorised") & F.col("barber_id").isNotNull()).select(
        "barber_id", "ts", "seq", "kind", "actor_id"
    ).checkpoint()
    start = barbers.select(
        F.col("id").alias("barber_id"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("long").alias("seq"),
        F.col("owner_id"),
    ).dropDuplicates(["barber_id"])
    first = (
        live.join(start.select("barber_id", F.col("owner_id").alias("_owner")), "barber_id")
        .filter(F.expr("if(_owner is null, kind = 'L', kind = 'U' and actor_id = _owner)"))
        .groupBy("barber_id")
        .agg(F.min_by("seq", F.struct("ts", "seq")).alias("seq"))
        .select("seq")
    )
    pointers, reached = successors(live).checkpoint(), first.checkpoint()
    ahead = reached
    while not ahead.isEmpty():
        ahead = reached.join(pointers, "seq").select(F.col("next").alias("seq")).checkpoint()
        reached = reached.unionByName(ahead).checkpoint()
        pointers = pointers.join(pointers.select(F.col("seq").alias("next"), F.col("next").alias("after")), "next").select(
            "seq", F.col("after").alias("next")
        ).checkpoint()
    changed = live.join(reached, "seq").select("barber_id", "ts", "seq", F.when(F.col("kind") == "L", F.col("actor_id")).alias("owner_id"))
    return start.unionByName(changed)


def successors(live: DataFrame) -> DataFrame:
    """For each request the one that would change the owner next, if it took effect: ``seq`` and ``next``.

    Time runs backwards here, so that the nearest later request is a running maximum over rows that come before.
    """
    back = live.withColumn("_t", -F.unix_micros("ts")).withColumn("_s", -F.col("seq"))
    day = F.floor(F.col("_t") / 86_400_000_000)

    def nearest(keys: list[str], kind: str) -> DataFrame:
        other = F.when(F.col("kind") == kind, F.struct("_t", "_s"))
        found = prefix_max_before(back, keys, ["_t", "_s"], day, {"_next": other})
        return found.filter((F.col("kind") != kind) & F.col("_next").isNotNull()).select("seq", (-F.col("_next._s")).alias("next"))

    return nearest(["barber_id", "actor_id"], "U").unionByName(nearest(["barber_id"], "L"))


def replay_owner_commands(commands: DataFrame, barbers: DataFrame, owners: DataFrame) -> DataFrame:
    """Each request with the barber's owner just before it and its outcome."""
    events = owner_events(commands, barbers, owners).checkpoint()
    markers = owner_changes(events, barbers)
    marks = markers.select(
        "barber_id", "ts", "seq", F.lit(1).alias("_k"), F.struct("owner_id").alias("_m"),
        F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("actor_id"),
        F.lit(None).cast("boolean").alias("authorised"),
    )
    evs = events.filter(F.col("barber_id").isNotNull()).select(
        "barber_id", "ts", "seq", F.lit(0).alias("_k"),
        F.lit(None).cast("struct<owner_id:string>").alias("_m"),
        "kind", "actor_id", "authorised",
    )
    # The owner before a request is the latest change marker before it: a
    # running maximum of (position, owner) over the barber's rows, counted in
    # day chunks so that one busy barber is not sorted in a single task. The
    # starting marker has the earliest position.
    first = F.lit("0001-01-01").cast("timestamp")
    ts = F.coalesce(F.col("ts"), first)
    seq = F.coalesce(F.col("seq"), F.lit(-(2**62)))
    marker = F.when(F.col("_k") == 1, F.struct(ts.alias("t"), seq.alias("s"), F.col("_m.owner_id").alias("owner_id")))
    both = evs.unionByName(marks).withColumn("_t", ts).withColumn("_s", seq)
    before = (
        prefix_max_before(both, ["barber_id"], ["_t", "_s", "_k"], F.date_trunc("day", ts), {"_prev": marker})
        .filter(F.col("_k") == 0)
        .select("seq", F.col("_prev.owner_id").alias("owner_before"))
    )
    return events.join(before, "seq", "left")


def link_owners(commands: DataFrame, barbers: DataFrame, owners: DataFrame) -> DataFrame:
    """Outcome of every link request: unauthorised, not_found, already_linked, ok."""
    r = replay_owner_commands(commands, barbers, owners).filter(F.col("kind") == "L")
    outcome = (
        F.when(~F.col("authorised"), F.lit("unauthorised"))
        .when(F.col("barber_id").isNull(), F.lit("not_found"))
        .when(
            F.col("owner_before").isNotNull() & (F.col("owner_before") != F.col("actor_id")),
            F.lit("already_linked"),
        )
        .otherwise(F.lit("ok"))
    )
    return r.select("seq", "barber_id", outcome.alias("outcome"))


def unlink_owners(commands: DataFrame, barbers: DataFrame, owners: DataFrame) -> DataFrame:
    """Outcome of every unlink request and whether it cleared the link."""
    r = replay_owner_commands(commands, barbers, owners).filter(F.col("kind") == "U")
    cleared = F.col("authorised") & F.coalesce(F.col("owner_before") == F.col("actor_id"), F.lit(False))
    return r.select(
        "seq",
        "barber_id",
        cleared.alias("cleared"),
        F.when(F.col("authorised"), F.lit("ok")).otherwise(F.lit("unauthorised")).alias("outcome"),
    )


def owner_roster(commands: DataFrame, barbers: DataFrame, owners: DataFrame) -> DataFrame:
    """Each barber's owner after every request, and whether it changed."""
    events = owner_events(commands, barbers, owners)
    markers = owner_changes(events, barbers)
    # The starting marker has a null position; nulls sort lowest, so any
    # later change wins the max.
    final = markers.groupBy("barber_id").agg(
        F.max_by(F.struct("owner_id"), F.struct("ts", "seq")).alias("f")
    )
    start = barbers.select(F.col("id").alias("barber_id"), F.col("owner_id").alias("_start")).dropDuplicates(
        ["barber_id"]
    )
    return start.join(final, "barber_id", "left").select(
        "barber_id",
        F.col("f.owner_id").alias("owner_id"),
        (~F.col("f.owner_id").eqNullSafe(F.col("_start"))).alias("changed"),
    )
