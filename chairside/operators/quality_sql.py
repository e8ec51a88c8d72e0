"""Reference SQL, in DuckDB's dialect, for the data-quality and visibility jobs."""

DANGLING_REFERENCES_SQL = """
select distinct * from (
  select 'bookings.barber_id' as edge, id as row_id, barber_id as missing_value from bookings
    where barber_id is not null and barber_id not in (select id from barbers)
  union all select 'bookings.client_id', id, client_id from bookings
    where client_id is not null and client_id not in (select id from client_profiles)
  union all select 'services.barber_id', id, barber_id from services
    where barber_id is not null and barber_id not in (select id from barbers)
  union all select 'barbers.owner_id', id, owner_id from barbers
    where owner_id is not null and owner_id not in (select id from owners)
  union all select 'barbers.id', id, id from barbers where id not in (select id from signups)
  union all select 'client_profiles.id', id, id from client_profiles where id not in (select id from signups)
  union all select 'owners.id', id, id from owners where id not in (select id from signups)
  union all select 'notifications.client_id', id, client_id from notifications
    where client_id is not null and client_id not in (select id from client_profiles)
  union all select 'notifications.barber_id', id, barber_id from notifications
    where barber_id is not null and barber_id not in (select id from barbers)
  union all select 'reviews.client_id', id, client_id from reviews
    where client_id is not null and client_id not in (select id from client_profiles)
  union all select 'reviews.barber_id', id, barber_id from reviews
    where barber_id is not null and barber_id not in (select id from barbers)
  union all select 'reviews.booking_id', id, booking_id from reviews
    where booking_id is not null and booking_id not in (select id from bookings))
"""

UNIQUE_VIOLATIONS_SQL = """
with k as (
  select 'barbers.telegram_chat_id' as key_name, cast(telegram_chat_id as varchar) as k1, '' as k2, id, created_at
    from barbers where telegram_chat_id is not null
  union all select 'client_profiles.telegram_chat_id', cast(telegram_chat_id as varchar), '', id, created_at
    from client_profiles where telegram_chat_id is not null
  union all select 'barbers.owner_link_code', owner_link_code, '', id, created_at
    from barbers where owner_link_code is not null
  union all select 'services.barber_service', barber_id, service_key, id, created_at
    from services where barber_id is not null and service_key is not null
  union all select 'bookings.active_slot', barber_id, cast(start_time as varchar), id, created_at
    from bookings where status in ('pending', 'confirmed') and barber_id is not null and start_time is not null
), r as (
  select *, first_value(id) over (partition by key_name, k1, k2 order by created_at nulls last, id) as kept_id
  from k)
select distinct key_name, id as row_id, kept_id from r where id <> kept_id
"""

VISIBLE_NOTIFICATIONS_SQL = """
select s.id as user_id, n.id as notification_id,
  bool_or(coalesce(n.barber_id = s.id, false)) as as_barber,
  bool_or(coalesce(n.client_id = s.id, false)) as as_client
from (select distinct id from signups) s join notifications n on n.barber_id = s.id or n.client_id = s.id
group by s.id, n.id
"""

CONSTRAINT_VIOLATIONS_SQL = """
select distinct * from (
  select 'bookings' as table_name, id as row_id, unnest(list_filter([
    case when status not in ('pending','confirmed','cancelled','completed','no_show') then 'status' end,
    case when deposit_status not in ('not_required','pending','paid','refund_due','refunded','forfeited')
      then 'deposit_status' end,
    case when barber_id is null then 'not_null:barber_id' end,
    case when client_name is null then 'not_null:client_name' end,
    case when start_time is null then 'not_null:start_time' end,
    case when status is null then 'not_null:status' end,
    case when deposit_status is null then 'not_null:deposit_status' end], lambda x: x is not null)) as rule
  from bookings
  union all
  select 'booking_versions', cast(seq as varchar), unnest(list_filter([
    case when status not in ('pending','confirmed','cancelled','completed','no_show') then 'status' end,
    case when deposit_status not in ('not_required','pending','paid','refund_due','refunded','forfeited')
      then 'deposit_status' end,
    case when barber_id is null then 'not_null:barber_id' end,
    case when client_name is null then 'not_null:client_name' end,
    case when start_time is null then 'not_null:start_time' end,
    case when status is null then 'not_null:status' end,
    case when deposit_status is null then 'not_null:deposit_status' end], lambda x: x is not null))
  from booking_versions
  union all
  select 'services', id, unnest(list_filter([
    case when not (service_key in ('haircut','beard_trim','haircut_beard','kids_haircut','lineup','coloring')
                   or service_key like 'custom_%') then 'service_key' end,
    case when barber_id is null then 'not_null:barber_id' end,
    case when service_key is null then 'not_null:service_key' end,
    case when duration_minutes is null then 'not_null:duration_minutes' end], lambda x: x is not null))
  from services
  union all
  select 'notifications', id, 'one_recipient' from notifications
    where (client_id is not null) = (barber_id is not null)
  union all
  select 'barbers', id, unnest(list_filter([
    case when full_name is null then 'not_null:full_name' end,
    case when phone is null then 'not_null:phone' end], lambda x: x is not null)) from barbers
  union all
  select 'client_profiles', id, 'not_null:full_name' from client_profiles where full_name is null
  union all
  select 'owners', id, 'not_null:full_name' from owners where full_name is null)
"""

VISIBLE_BOOKINGS_SQL = """
with s as (select distinct id from signups),
r as (
  select barber_id as user_id, id as booking_id, 1 as k from bookings
  union all select client_id, id, 2 from bookings where client_id is not null
  union all select br.owner_id, b.id, 4 from bookings b join barbers br on br.id = b.barber_id
    where br.owner_id is not null)
select user_id, booking_id, bool_or(k = 1) as as_barber, bool_or(k = 2) as as_client, bool_or(k = 4) as as_owner
from r where user_id in (select id from s) group by user_id, booking_id
"""

NIGHTLY_QUALITY_AUDIT_SQL = (
    "select distinct * from ("
    " select 'constraint' as \"check\", table_name, row_id, rule as detail from (" + CONSTRAINT_VIOLATIONS_SQL + ")"
    " union all"
    " select 'reference', split_part(edge, '.', 1), row_id, edge from (" + DANGLING_REFERENCES_SQL + ")"
    " union all"
    " select 'unique', split_part(key_name, '.', 1), row_id, key_name from (" + UNIQUE_VIOLATIONS_SQL + "))"
)


def _load_counts(table: str, first: str, checked: bool) -> str:
    bad = (
        f"count(*) filter (where cast({first} as varchar) in (select row_id from v where table_name = '{table}'))"
        if checked else "0"
    )
    return (
        f"select '{table}' as table_name, count(*) as rows_read, cast({bad} as bigint) as rows_bad, "
        f"count(*) - cast({bad} as bigint) as rows_written from {table}"
    )


LOAD_DOMAIN_TABLES_SQL = (
    "with v as (" + CONSTRAINT_VIOLATIONS_SQL + ")\n"
    + "\nunion all\n".join(
        _load_counts(t, first, checked)
        for t, first, checked in [
            ("signups", "id", False), ("barbers", "id", True), ("client_profiles", "id", True),
            ("owners", "id", True), ("services", "id", True), ("bookings", "id", True),
            ("booking_versions", "seq", True), ("commands", "seq", False), ("payment_callbacks", "seq", False),
            ("chat_updates", "seq", False), ("notifications", "id", True), ("reviews", "id", False),
        ]
    )
)
