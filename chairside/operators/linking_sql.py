"""Reference SQL, in DuckDB's dialect, for the chat-update parsers."""

PARSE_CHAT_UPDATES_SQL = """
with j as (select seq, received_at, try_cast(payload as json) as p from chat_updates),
f as (
  select seq, received_at,
    case when json_type(p, '$.update_id') in ('UBIGINT', 'BIGINT') then cast(json_extract(p, '$.update_id') as bigint) end
      as update_id,
    case when json_type(p, '$.message.chat.id') in ('UBIGINT', 'BIGINT') then cast(json_extract(p, '$.message.chat.id') as bigint) end
      as chat_id,
    case when json_type(p, '$.message.text') = 'VARCHAR' then json_extract_string(p, '$.message.text') end as text
  from j),
k as (
  select *, regexp_extract(text, '^/start[\\s\\x0B\\p{Z}\\x{FEFF}]+([^\\s\\x0B\\p{Z}\\x{FEFF}]+)', 1) as code0 from f
  where text is not null and text <> '' and chat_id is not null and chat_id <> 0)
select seq, received_at, update_id, chat_id, text,
  case when code0 <> '' then 'start' when starts_with(text, '/') then 'command' else 'name_reply' end as kind,
  case when code0 <> '' then upper(code0) end as code
from k
"""

NEW_CHAT_UPDATES_SQL = """
with j as (
  select seq, payload, try_cast(payload as json) as p from chat_updates),
k as (
  select seq, payload, cast(json_extract(p, '$.update_id') as bigint) as update_id from j
  where json_type(p, '$.update_id') in ('UBIGINT', 'BIGINT')),
f as (select update_id, arg_min(payload, seq) as payload, min(seq) as seq from k where update_id > 0 group by update_id)
select update_id, seq, payload, max(update_id) over () as new_offset from f
"""
