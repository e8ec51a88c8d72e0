"""Reference SQL, in DuckDB's dialect, for the reminder and inbox jobs.

Each constant restates one job's rule as plain set SQL over the raw tables
(registered as views under their table names). Tests run it in DuckDB and
compare the rows with the Spark job.
"""

REBOOK_REMINDERS_SQL = """
with opted as (
  select id as barber_id, full_name as barber_name,
         timestamp '2026-02-15 09:00:00' - to_days(coalesce(auto_reminder_days, 21)) as cutoff
  from barbers where auto_reminders_enabled
), cand as (
  select b.id as booking_id, b.client_id, b.barber_id, b.completed_at, o.barber_name, o.cutoff
  from bookings b join opted o on b.barber_id = o.barber_id
  where b.status = 'completed' and b.client_id is not null and b.completed_at <= o.cutoff
), live as (
  select * from cand c where not exists (
    select 1 from notifications n join bookings nb on nb.id = n.related_booking_id
    where n.type = 'rebook_reminder' and n.client_id = c.client_id
      and nb.client_id = c.client_id and nb.barber_id = c.barber_id
      and n.created_at >= c.cutoff)
)
select client_id, barber_id, booking_id, completed_at, barber_name from (
  select *, row_number() over (partition by client_id, barber_id
                               order by completed_at desc, booking_id desc) as rn
  from live) where rn = 1
"""

DAILY_REMINDERS_SQL = """
select b.id as booking_id, b.client_id, c.telegram_chat_id as chat_id, b.start_time,
       c.telegram_chat_id is not null as sent
from bookings b left join client_profiles c on c.id = b.client_id
where b.status = 'confirmed' and b.start_time > timestamp '2026-02-15 04:00:00'
  and (b.last_daily_reminder_date is null or b.last_daily_reminder_date < date '2026-02-15')
"""

LATEST_NOTIFICATIONS_SQL = """
select recipient_id, cast(rnk as integer) as rank, id as notification_id, type, created_at from (
  select coalesce(barber_id, client_id) as recipient_id, id, type, created_at,
         row_number() over (partition by coalesce(barber_id, client_id)
                            order by created_at desc nulls last, id desc) as rnk
  from notifications where coalesce(barber_id, client_id) is not null)
where rnk <= 5
"""

ANSWER_NOTIFICATIONS_SQL = """
with v as (select distinct on (seq) * from booking_versions order by seq),
ch as (
  select *, lag(status) over (partition by id order by written_at, seq) as old_status from v)
select seq, id as booking_id, client_id,
  case when status = 'confirmed' and old_status is distinct from 'confirmed' then 'booking_confirmed'
       else 'booking_cancelled_by_barber' end as type,
  strftime(start_time + interval 5 hour, '%d.%m %H:%M') as when_text, written_at as created_at
from ch
where op = 'update' and client_id is not null and (
  (status = 'confirmed' and old_status is distinct from 'confirmed') or
  (status = 'cancelled' and old_status is distinct from 'cancelled'
   and cancelled_by is distinct from 'client'))
"""

UPCOMING_REMINDERS_SQL = """
with t as (select unnest(generate_series(timestamp '2026-02-15 00:00:00', timestamp '2026-02-15 23:50:00',
                                          interval 10 minute)) as tick),
due as (
  select b.id, b.barber_id, b.client_id, b.start_time, min(t.tick) as tick
  from bookings b join t on b.start_time between t.tick + interval 165 minute and t.tick + interval 180 minute
  where b.status = 'confirmed' and not b.reminded_3h
  group by all)
select d.tick, d.id as booking_id, 'barber' as recipient_role, d.barber_id as recipient_id,
       br.telegram_chat_id as chat_id, d.start_time
from due d join barbers br on br.id = d.barber_id where br.telegram_chat_id is not null
union all
select d.tick, d.id, 'client', d.client_id, c.telegram_chat_id, d.start_time
from due d join client_profiles c on c.id = d.client_id where c.telegram_chat_id is not null
"""

REVIEW_BROADCAST_SQL = """
select r.id as review_id, c.id as recipient_id, c.telegram_chat_id as chat_id, b.full_name as barber_name, r.rating,
  case when r.comment is null or regexp_matches(r.comment, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]*$') then null
       else replace(replace(replace(
         regexp_replace(r.comment, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+|[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+$', '', 'g'),
         '&', '&amp;'), '<', '&lt;'), '>', '&gt;') end as comment_html
from reviews r
join client_profiles c on c.telegram_chat_id is not null and (r.client_id is null or c.id <> r.client_id)
left join barbers b on b.id = r.barber_id
where r.created_at >= timestamp '2026-02-14 00:00:00' and r.created_at < timestamp '2026-02-15 00:00:00'
"""

ISSUE_LINK_CODES_SQL = """
select user_id, code, role, created_at from (
  select actor_id as user_id, code, role, ts as created_at,
         row_number() over (partition by actor_id order by ts desc, seq desc) as rn
  from commands where action = 'link_code' and actor_id is not null and role in ('client', 'barber')
    and code is not null)
where rn = 1
"""

PUSH_FANOUT_SQL = """
with s as (select * from commands where action = 'subscribe' and actor_id is not null and endpoint is not null),
h as (select endpoint, arg_min(actor_id, (ts, seq)) as user_id from s group by endpoint),
n as (select id, coalesce(barber_id, client_id) as recipient_id from notifications)
select n.id as notification_id, n.recipient_id, h.endpoint,
  case when n.recipient_id is null then 'no_recipient' when h.endpoint is null then 'no_device' else 'payload' end
    as status
from n left join h on h.user_id = n.recipient_id
"""

WRITE_OUTBOX_SQL = """
select distinct on (id) id as message_id, coalesce(client_id, barber_id) as recipient_id,
  case when client_id is not null then 'client' else 'barber' end as recipient_role, type, related_booking_id,
  message as body, cast(created_at as date) as created_date
from notifications
where type in ('booking_inquiry', 'booking_confirmed', 'booking_cancelled_by_barber', 'rebook_reminder')
  and (client_id is null) <> (barber_id is null)
"""

UPSERT_SUBSCRIPTIONS_SQL = """
with s as (select * from commands where action = 'subscribe' and actor_id is not null and endpoint is not null),
h as (select endpoint, arg_min(actor_id, (ts, seq)) as user_id from s group by endpoint),
w as (select s.* from s join h on h.endpoint = s.endpoint and h.user_id = s.actor_id)
select endpoint, arg_max(actor_id, (ts, seq)) as user_id, arg_max(p256dh, (ts, seq)) as p256dh,
  arg_max(auth_key, (ts, seq)) as auth_key, substr(arg_max(user_agent, (ts, seq)), 1, 300) as user_agent,
  max(ts) as updated_at
from w group by endpoint
"""

STREAM_INSERTS_SQL = """
select 'profile' as kind, user_id as source_id, cast(null as varchar) as target, profile as status
from ({profiles}) where profile <> 'none'
union all
select 'push', notification_id, endpoint, status from ({pushes})
"""

STREAM_REMINDERS_SQL = (
    "select tick, 'upcoming' as kind, booking_id, recipient_id, recipient_role from (" + UPCOMING_REMINDERS_SQL + ")"
    " union all select timestamp '2026-02-15 04:00:00', 'daily', booking_id, client_id, 'client' from ("
    + DAILY_REMINDERS_SQL + ") where sent"
    " union all select timestamp '2026-02-15 09:00:00', 'rebook', booking_id, client_id, 'client' from ("
    + REBOOK_REMINDERS_SQL + ")"
)
