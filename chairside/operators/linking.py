"""Chat-bot updates: parsing, polling offsets, link codes and chat linking.

Updates are replayed in ``(received_at, seq)`` order of their first copy.
Link codes live from their issue time until the user's next code. A code is
consumed by its first start message inside that span, so linking reduces to
a range-checked equi-join on the code and a grouped ``min`` per code. Which
profile holds a chat at a reply is an as-of lookup: a running ``last`` over
the chat's link and reply events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.expressions import utrim

_WS = r"[\s\p{Z}\x{FEFF}]"
START_PATTERN = rf"^/start{_WS}+([^\s\p{{Z}}\x{{FEFF}}]+)"
NAME_LIMIT = 60


def _payload() -> Column:
    return F.try_parse_json(F.col("payload"))


_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"


def _json_integer(v: Column, path: str) -> Column:
    """A JSON integer at ``path``; strings and fractions give null."""
    is_int = F.coalesce(F.schema_of_variant(F.variant_get(v, path, "variant")).rlike(_INTEGER_TYPES), F.lit(False))
    return F.when(is_int, F.try_variant_get(v, path, "bigint"))


def _json_string(v: Column, path: str) -> Column:
    """A JSON string at ``path``; other types give null."""
    is_text = F.coalesce(F.schema_of_variant(F.variant_get(v, path, "variant")) == "STRING", F.lit(False))
    return F.when(is_text, F.try_variant_get(v, path, "string"))


def update_id_of(payload: Column) -> Column:
    """The update id of a raw payload: a JSON integer, else null."""
    return _json_integer(F.try_parse_json(payload), "$.update_id")


def _update_id(v: Column) -> Column:
    return _json_integer(v, "$.update_id")


def parse_chat_updates(updates: DataFrame) -> DataFrame:
    """Chat id, text and kind of each usable update (``message`` only).

    Rows are dropped when the payload is not JSON, the text is missing or
    empty, or the chat id is missing or 0. ``/start <code>`` gives kind
    ``start`` with the code upper-cased; other texts starting with ``/`` are
    commands; everything else is a name reply. Repeats are kept.
    """
    v = _payload()
    staged = updates.select(
        "seq",
        "received_at",
        _update_id(v).alias("update_id"),
        _json_integer(v, "$.message.chat.id").alias("chat_id"),
        _json_string(v, "$.message.text").alias("text"),
    ).filter(F.col("text").isNotNull() & (F.col("text") != "") & F.col("chat_id").isNotNull() & (F.col("chat_id") != 0))
    code = F.regexp_extract(F.col("text"), START_PATTERN, 1)
    kind = (
        F.when(code != "", F.lit("start"))
        .when(F.col("text").startswith("/"), F.lit("command"))
        .otherwise(F.lit("name_reply"))
    )
    return staged.select(
        "seq", "received_at", "update_id", "chat_id", "text", kind.alias("kind"),
        F.when(code != "", F.upper(code)).alias("code"),
    )


def first_copies(parsed: DataFrame) -> DataFrame:
    """One row per update id: the copy with the lowest seq.

    A grouped ``min_by`` combines map-side, so even an update delivered very
    many times is reduced before the shuffle, and each row is read once.
    """
    keyed = parsed.filter(F.col("update_id").isNotNull())
    rest = [c for c in keyed.columns if c != "update_id"]
    first = keyed.groupBy("update_id").agg(F.min_by(F.struct(*rest), F.col("seq")).alias("_r"))
    return first.select("update_id", *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*keyed.columns)


def new_chat_updates(updates: DataFrame, offset: int) -> DataFrame:
    """Updates past the stored offset, first copy each, with the new offset.

    The new offset is one global maximum, a single row joined back to every
    kept update.
    """
    v = _payload()
    keyed = updates.select("seq", "payload", _update_id(v).alias("update_id")).filter(
        F.col("update_id").isNotNull() & (F.col("update_id") > F.lit(offset))
    )
    first = keyed.groupBy("update_id").agg(F.min_by("payload", "seq").alias("payload"), F.min("seq").alias("seq"))
    top = first.agg(F.max("update_id").alias("new_offset"))
    return first.crossJoin(F.broadcast(top)).select("update_id", "seq", "payload", "new_offset")


def issued_codes(commands: DataFrame) -> DataFrame:
    """Accepted link-code requests with the span in which each code is current.

    A code is current from its request's ``ts`` until the same user's next
    accepted request (``until`` is null for the latest one).
    """
    acc = commands.filter(
        (F.col("action") == "link_code")
        & F.col("actor_id").isNotNull()
        & F.col("role").isin("client", "barber")
        & F.col("code").isNotNull()
    ).select(F.col("actor_id").alias("user_id"), "code", "role", "ts", "seq")
    w = Window.partitionBy("user_id").orderBy("ts", "seq")
    return acc.withColumn("until", F.lead("ts").over(w))


def issue_link_codes(commands: DataFrame) -> DataFrame:
    """Each user's current code: the latest accepted request by (ts, seq)."""
    acc = commands.filter(
        (F.col("action") == "link_code")
        & F.col("actor_id").isNotNull()
        & F.col("role").isin("client", "barber")
        & F.col("code").isNotNull()
    )
    last = acc.groupBy(F.col("actor_id").alias("user_id")).agg(
        F.max_by(F.struct("code", "role", "ts"), F.struct("ts", "seq")).alias("c")
    )
    return last.select("user_id", "c.code", "c.role", F.col("c.ts").alias("created_at"))


def _starts(updates: DataFrame) -> DataFrame:
    return first_copies(parse_chat_updates(updates)).filter(F.col("kind") == "start")


def link_starts(starts: DataFrame, codes: DataFrame, used_codes: DataFrame | None = None) -> DataFrame:
    """Decide start messages against issued codes: first use of a current code links.

    ``starts`` holds ``(seq, update_id, chat_id, code, received_at)``;
    ``codes`` is :func:`issued_codes`; ``used_codes`` lists codes consumed
    before these starts. Adds ``user_id``, ``role``, ``outcome`` and ``_pos``.
    """
    c = codes.select(
        "code", F.col("user_id").alias("_user"), F.col("role").alias("_role"),
        F.col("ts").alias("_from"), F.col("until").alias("_until"), F.col("seq").alias("_cseq"),
    )
    live = starts.join(c, "code").filter(
        (F.col("_from") <= F.col("received_at")) & (F.col("_until").isNull() | (F.col("received_at") < F.col("_until")))
    )
    if used_codes is not None:
        live = live.join(used_codes.select("code").distinct(), "code", "left_anti")
    # If one code text is current for two issues at once, the later issue wins.
    live = live.groupBy("seq").agg(
        F.max_by(F.struct("_user", "_role"), F.struct("_from", "_cseq")).alias("i"),
        F.first("code").alias("code"),
        F.first("received_at").alias("received_at"),
    )
    first_use = live.groupBy("code").agg(F.min(F.struct("received_at", "seq")).alias("_first"))
    linked = (
        live.join(first_use, "code")
        .filter(F.struct("received_at", "seq") == F.col("_first"))
        .select(
            "seq", F.col("i._user").alias("user_id"),
            F.when(F.col("i._role") == "barber", "barber").otherwise("client").alias("role"),
        )
    )
    out = starts.join(linked, "seq", "left").withColumn(
        "outcome", F.when(F.col("user_id").isNotNull(), F.lit("linked")).otherwise(F.lit("expired"))
    )
    return out.withColumn("_pos", F.struct("received_at", "seq"))


def link_chats(updates: DataFrame, commands: DataFrame, barbers: DataFrame, clients: DataFrame) -> DataFrame:
    """Replay start messages: the first use of a current code links the chat.

    The chat leaves any profile it had and joins the code's user in the
    table named by the code's role. ``active_at_end`` (see
    :func:`link_chat_outcomes`) says the link still stands after the replay:
    the profile exists and no later link took the chat or the profile.
    """
    starts = _starts(updates).select("seq", "update_id", "chat_id", "code", "received_at")
    return link_starts(starts, issued_codes(commands))


def current_holders(links: DataFrame) -> DataFrame:
    """Links still standing: the latest for both their chat and their profile.

    ``links`` holds ``(chat_id, role, user_id, _pos)``.
    """
    last_chat = links.groupBy("chat_id").agg(F.max("_pos").alias("_lc"))
    last_prof = links.groupBy("role", "user_id").agg(F.max("_pos").alias("_lp"))
    return (
        links.join(last_chat, "chat_id")
        .join(last_prof, ["role", "user_id"])
        .filter((F.col("_pos") == F.col("_lc")) & (F.col("_pos") == F.col("_lp")))
        .select("chat_id", "role", "user_id", "_pos")
    )


def _link_events(updates: DataFrame, commands: DataFrame, barbers: DataFrame, clients: DataFrame) -> DataFrame:
    """Linked starts with whether each still stands at the end."""
    out = link_chats(updates, commands, barbers, clients)
    links = out.filter(F.col("outcome") == "linked")
    last_chat = links.groupBy("chat_id").agg(F.max("_pos").alias("_lc"))
    last_prof = links.groupBy("role", "user_id").agg(F.max("_pos").alias("_lp"))
    profiles = (
        barbers.select(F.col("id").alias("user_id"), F.lit("barber").alias("role"))
        .unionByName(clients.select(F.col("id").alias("user_id"), F.lit("client").alias("role")))
        .distinct()
        .withColumn("_exists", F.lit(True))
    )
    flagged = (
        out.join(last_chat, "chat_id", "left")
        .join(last_prof, ["role", "user_id"], "left")
        .join(profiles, ["role", "user_id"], "left")
    )
    active = (
        (F.col("outcome") == "linked")
        & F.col("_exists").isNotNull()
        & (F.col("_pos") == F.col("_lc"))
        & (F.col("_pos") == F.col("_lp"))
    )
    return flagged.withColumn("active_at_end", F.coalesce(active, F.lit(False)))


def link_chat_outcomes(updates: DataFrame, commands: DataFrame, barbers: DataFrame, clients: DataFrame) -> DataFrame:
    return _link_events(updates, commands, barbers, clients).select(
        "seq", "update_id", "chat_id", "code", "outcome", "user_id", "role", "active_at_end"
    )


def linked_chat_ids(links: DataFrame, barbers: DataFrame, clients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profiles with the chat id the replay leaves them (null when unlinked)."""
    final = links.filter(F.col("active_at_end")).select("role", F.col("user_id").alias("id"), F.col("chat_id").alias("_chat"))

    def apply(df: DataFrame, role: str) -> DataFrame:
        f = final.filter(F.col("role") == role).drop("role")
        return df.join(f, "id", "left").withColumn("telegram_chat_id", F.col("_chat")).drop("_chat")

    return apply(barbers, "barber"), apply(clients, "client")


def replies_from_parsed(parsed: DataFrame) -> DataFrame:
    """Non-blank name replies among parsed updates, trimmed and cut to 60 characters."""
    return (
        parsed.filter(F.col("kind") == "name_reply")
        .withColumn("name", F.substring(utrim(F.col("text")), 1, NAME_LIMIT))
        .filter(F.col("name") != "")
        .select("seq", "chat_id", "name", F.struct("received_at", "seq").alias("_pos"))
    )


def name_replies(updates: DataFrame) -> DataFrame:
    """Non-blank name replies (first copies), trimmed and cut to 60 characters."""
    return replies_from_parsed(first_copies(parse_chat_updates(updates)))


_LINK_TYPE = "struct<role:string,user_id:string,_taken_at:struct<received_at:timestamp,seq:bigint>>"


def name_profiles(
    links: DataFrame, replies: DataFrame, barbers: DataFrame, clients: DataFrame, named_before: DataFrame | None = None
) -> DataFrame:
    """Give each existing profile the first name replied from the chat it holds.

    ``links`` holds ``(chat_id, role, user_id, _pos)`` and ``replies``
    ``(seq, chat_id, name, _pos)``. The holder of a chat at a reply is the
    latest link of that chat before it, provided no later link (still before
    the reply) took that profile: an as-of lookup by a running ``last`` over
    each chat's links and replies. Profiles in ``named_before`` keep their
    names.
    """
    wp = Window.partitionBy("role", "user_id").orderBy("_pos")
    links = links.withColumn("_taken_at", F.lead("_pos").over(wp))
    ev = links.select(
        "chat_id", "_pos", F.struct("role", "user_id", "_taken_at").cast(_LINK_TYPE).alias("_link"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("long").alias("seq"),
    ).unionByName(
        replies.select("chat_id", "_pos", F.lit(None).cast(_LINK_TYPE).alias("_link"), "name", "seq")
    )
    wc = Window.partitionBy("chat_id").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    held = (
        ev.withColumn("_holder", F.last("_link", ignorenulls=True).over(wc))
        .filter(F.col("name").isNotNull() & F.col("_holder").isNotNull())
        .filter(F.col("_holder._taken_at").isNull() | (F.col("_pos") < F.col("_holder._taken_at")))
        .select(F.col("_holder.role").alias("role"), F.col("_holder.user_id").alias("user_id"), "name", "seq", "_pos")
    )
    profiles = (
        barbers.select(F.col("id").alias("user_id"), F.lit("barber").alias("role"))
        .unionByName(clients.select(F.col("id").alias("user_id"), F.lit("client").alias("role")))
        .distinct()
    )
    named = held.join(profiles, ["role", "user_id"], "left_semi")
    if named_before is not None:
        named = named.join(named_before.select("role", "user_id"), ["role", "user_id"], "left_anti")
    first = named.groupBy("role", "user_id").agg(F.min_by(F.struct("name", "seq"), "_pos").alias("n"))
    return first.select("role", "user_id", F.col("n.name").alias("display_name"), F.col("n.seq").alias("seq"))


def capture_display_names(
    updates: DataFrame, commands: DataFrame, barbers: DataFrame, clients: DataFrame
) -> DataFrame:
    """Name each profile from the first non-blank reply sent from the chat it holds."""
    links = link_chats(updates, commands, barbers, clients).filter(F.col("outcome") == "linked")
    return name_profiles(
        links.select("chat_id", "role", "user_id", "_pos"), name_replies(updates), barbers, clients
    )
