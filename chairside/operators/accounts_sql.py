"""Reference SQL, in DuckDB's dialect, for account jobs."""

RESOLVE_ROLES_SQL = """
select s.id as user_id,
  case when s.id in (select id from client_profiles) then 'client'
       when s.id in (select id from barbers) then 'barber'
       when s.id in (select id from owners) then 'owner' else 'none' end as role
from signups s
"""

CHAT_LINK_STATUS_SQL = """
select s.id as user_id,
  s.id in (select id from barbers where telegram_chat_id is not null
           union select id from client_profiles where telegram_chat_id is not null) as linked
from signups s
"""

ORPHAN_ACCOUNTS_SQL = """
with r as (select id, email, json_extract_string(try_cast(raw_user_meta_data as json), '$.role') as role from signups)
select id as user_id, email, role from r
where role in ('barber', 'client', 'owner')
  and id not in (select id from barbers union select id from client_profiles union select id from owners)
"""

ERASE_ACCOUNTS_SQL = """
with e as (select distinct actor_id as uid from commands where action = 'delete_account' and actor_id is not null),
gone_bookings as (
  select distinct id from bookings where barber_id in (select uid from e) or client_id in (select uid from e))
select distinct * from (
  select 'signups' as table_name, id as row_id, 'deleted' as action from signups where id in (select uid from e)
  union all select 'barbers', id, 'deleted' from barbers where id in (select uid from e)
  union all select 'client_profiles', id, 'deleted' from client_profiles where id in (select uid from e)
  union all select 'owners', id, 'deleted' from owners where id in (select uid from e)
  union all select 'reviews', id, 'deleted' from reviews
    where client_id in (select uid from e) or barber_id in (select uid from e)
  union all select 'notifications', id, 'deleted' from notifications
    where client_id in (select uid from e) or barber_id in (select uid from e)
  union all select 'services', id, 'deleted' from services where barber_id in (select uid from e)
  union all select 'bookings', id, 'deleted' from gone_bookings
  union all select 'booking_versions', cast(seq as varchar), 'deleted' from booking_versions
    where id in (select id from gone_bookings)
  union all select 'barbers', id, 'owner_cleared' from barbers
    where id not in (select uid from e) and owner_id in (select uid from e))
"""

PROFILES_FROM_SIGNUPS_SQL = """
with m as (
  select id, case when raw_user_meta_data is null then '{}'::json else try_cast(raw_user_meta_data as json) end as j
  from signups),
f as (
  select id, j,
    case when j is not null and json_type(j) = 'OBJECT' then json_extract_string(j, '$.role') end as role,
    json_extract_string(j, '$.years_experience') as yrs,
    json_type(j, '$.specialties') as spec_type
  from m),
p as (
  select *,
    case when role not in ('barber', 'client', 'owner') or role is null then 'none'
         when role = 'barber' and yrs is not null and yrs <> ''
              and not regexp_matches(yrs, '^\\s*[+-]?[0-9]+\\s*$') then 'none'
         when role = 'barber' and spec_type is not null and spec_type <> 'ARRAY' then 'none'
         else role end as profile
  from f)
select id as user_id, profile,
  case when profile <> 'none' then coalesce(json_extract_string(j, '$.full_name'), '') end as full_name,
  case when profile = 'barber' then coalesce(json_extract_string(j, '$.phone'), '')
       when profile = 'client' then json_extract_string(j, '$.phone') end as phone,
  case when profile = 'barber' then json_extract_string(j, '$.district') end as district,
  case when profile = 'barber' then json_extract_string(j, '$.bio') end as bio,
  case when profile = 'barber' and yrs <> '' then cast(trim(yrs) as integer) end as years_experience,
  case when profile = 'barber' then
    case when spec_type is null then []::varchar[] else from_json(json_extract(j, '$.specialties'), '["VARCHAR"]') end
  end as specialties,
  case when profile = 'owner' then json_extract_string(j, '$.shop_name') end as shop_name
from p
"""

BACKFILL_PROFILES_SQL = """
select * from (""" + PROFILES_FROM_SIGNUPS_SQL + """) p
where (profile = 'barber' and user_id not in (select id from barbers))
   or (profile = 'client' and user_id not in (select id from client_profiles))
   or (profile = 'owner' and user_id not in (select id from owners))
"""

SIGNUP_REPAIR_SQL = """
with m as (
  select id, try_cast(raw_user_meta_data as json) as j from signups),
r as (
  select id, j, json_extract_string(j, '$.role') as role from m
  where json_extract_string(j, '$.role') in ('barber', 'client', 'owner')),
need as (
  select * from r
  where (role = 'barber' and id not in (select id from barbers))
     or (role = 'client' and id not in (select id from client_profiles))
     or (role = 'owner' and id not in (select id from owners)))
select n.id as user_id, n.role,
  case when json_extract_string(n.j, '$.years_experience') is not null
            and json_extract_string(n.j, '$.years_experience') <> ''
            and not regexp_matches(json_extract_string(n.j, '$.years_experience'), '^\\s*[+-]?[0-9]+\\s*$')
         then 'years_experience'
       when json_type(n.j, '$.specialties') is not null and json_type(n.j, '$.specialties') <> 'ARRAY'
         then 'specialties'
       else 'other' end as problem
from need n join (""" + PROFILES_FROM_SIGNUPS_SQL + """) p on p.user_id = n.id
where p.profile = 'none'
"""

NORMALIZE_SIGNUPS_SQL = """
with m as (
  select id, try_cast(raw_user_meta_data as json) as j0 from signups),
o as (select id, case when j0 is not null and json_type(j0) = 'OBJECT' then j0 end as j from m),
t as (
  select id,
    regexp_replace(json_extract_string(j, '$.role'), '^[\\s\\p{Z}\\x{FEFF}\\x{85}]+|[\\s\\p{Z}\\x{FEFF}\\x{85}]+$', '', 'g') as role,
    regexp_replace(json_extract_string(j, '$.full_name'), '^[\\s\\p{Z}\\x{FEFF}\\x{85}]+|[\\s\\p{Z}\\x{FEFF}\\x{85}]+$', '', 'g') as full_name,
    regexp_replace(json_extract_string(j, '$.phone'), '^[\\s\\p{Z}\\x{FEFF}\\x{85}]+|[\\s\\p{Z}\\x{FEFF}\\x{85}]+$', '', 'g') as phone,
    regexp_replace(json_extract_string(j, '$.telegram_username'), '^[\\s\\p{Z}\\x{FEFF}\\x{85}]+|[\\s\\p{Z}\\x{FEFF}\\x{85}]+$', '', 'g') as handle,
    regexp_replace(json_extract_string(j, '$.shop_name'), '^[\\s\\p{Z}\\x{FEFF}\\x{85}]+|[\\s\\p{Z}\\x{FEFF}\\x{85}]+$', '', 'g') as shop
  from o)
select id as user_id,
  case when role in ('barber', 'client', 'owner') then role else 'barber' end as role,
  coalesce(full_name, '') as full_name, coalesce(phone, '') as phone, nullif(handle, '') as telegram_username,
  case when role = 'owner' then shop end as shop_name
from t
"""
