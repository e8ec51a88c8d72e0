"""Chat linking and owner-link jobs over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chairside.operators import linking as K
from chairside.operators import owners as O
from chairside.plans import publish
from chairside.sources.tables import prepare_session, read_table, write_table

FIRST_POLL_OFFSET = 0


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def run_parse_chat_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return K.parse_chat_updates(_t(spark, data_dir, "chat_updates"))


def run_new_chat_updates(
    spark: SparkSession, data_dir: str, offset: int = FIRST_POLL_OFFSET, out: str | None = None
) -> DataFrame:
    """Write the updates past ``offset``, then the offset that the next poll starts from."""
    prepare_session(spark)
    out = publish.output_folder(spark, out, "chat-poll")
    kept = publish.stored(K.new_chat_updates(_t(spark, data_dir, "chat_updates"), offset), f"{out}/result")
    publish.store_poll_offset(spark, kept, f"{out}/poll_offset", offset)
    return kept


def run_issue_link_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return K.issue_link_codes(_t(spark, data_dir, "commands"))


def _chat_inputs(spark: SparkSession, data_dir: str):
    return (
        _t(spark, data_dir, "chat_updates"),
        _t(spark, data_dir, "commands"),
        _t(spark, data_dir, "barbers"),
        _t(spark, data_dir, "client_profiles"),
    )


def run_link_chats(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Replay link messages, and write both profile tables with the chat ids that result."""
    prepare_session(spark)
    out = publish.output_folder(spark, out, "link-chats")
    updates, commands, barbers, clients = _chat_inputs(spark, data_dir)
    links = publish.stored(K.link_chat_outcomes(updates, commands, barbers, clients), f"{out}/result")
    for name, profiles in zip(("barbers", "client_profiles"), K.linked_chat_ids(links, barbers, clients), strict=True):
        write_table(profiles, f"{out}/{name}")
    return links


def run_capture_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return K.capture_display_names(*_chat_inputs(spark, data_dir))


def _owner_inputs(spark: SparkSession, data_dir: str):
    return _t(spark, data_dir, "commands"), _t(spark, data_dir, "barbers"), _t(spark, data_dir, "owners")


def run_link_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return O.link_owners(*_owner_inputs(spark, data_dir))


def run_unlink_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return O.unlink_owners(*_owner_inputs(spark, data_dir))


def run_owner_roster(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each barber's owner after all requests; writes the barbers with it."""
    prepare_session(spark)
    out = publish.output_folder(spark, out, "owner-roster")
    commands, barbers, owners = _owner_inputs(spark, data_dir)
    roster = publish.stored(O.owner_roster(commands, barbers, owners), f"{out}/result")
    write_table(publish.apply_owner_roster(barbers, roster), f"{out}/barbers")
    return roster
