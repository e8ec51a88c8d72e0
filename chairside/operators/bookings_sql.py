"""Reference SQL, in DuckDB's dialect, for booking lifecycle jobs.

Each constant restates one job's rule as set SQL over the raw tables,
registered as views under their own names. Tests compare them with Spark.
"""

ACTIVE_CLIENTS_SQL = """
select b.client_id, count(*) as active_count, min(b.start_time) as next_start
from bookings b
where b.status in ('pending', 'confirmed') and b.start_time >= timestamp '2026-02-15 00:00:00'
  and b.client_id in (select id from client_profiles)
group by b.client_id
"""

SLOT_CONFLICTS_SQL = """
with a as (select * from bookings where status in ('pending', 'confirmed')),
g as (
  select *, count(*) over (partition by barber_id, start_time) as group_size,
         row_number() over (partition by barber_id, start_time order by created_at nulls last, id) as rn
  from a)
select id as booking_id, barber_id, start_time, group_size, rn = 1 as holds_slot from g where group_size >= 2
"""

AUTHORIZE_BOOKING_INSERTS_SQL = """
select c.seq,
  case when c.actor_id is null then false
       when c.client_id is null and c.barber_id = c.actor_id then true
       when c.client_id is null or c.client_id <> c.actor_id then false
       when exists (select 1 from bookings b where b.client_id = c.client_id
                    and b.status in ('pending', 'confirmed')
                    and b.start_time >= date_trunc('day', c.ts)) then false
       else true end as allowed,
  case when c.actor_id is null then 'anonymous'
       when c.client_id is null and c.barber_id = c.actor_id then 'walk_in'
       when c.client_id is null or c.client_id <> c.actor_id then 'not_own'
       when exists (select 1 from bookings b where b.client_id = c.client_id
                    and b.status in ('pending', 'confirmed')
                    and b.start_time >= date_trunc('day', c.ts)) then 'client_active'
       else 'ok' end as reason
from commands c where c.action = 'book'
"""

BOOKING_CHANGES_SQL = """
with v as (select distinct on (seq) * from booking_versions order by seq)
select seq, id as booking_id, written_at, op,
  lag(status) over w as old_status, status as new_status,
  lag(cancelled_by) over w as old_cancelled_by, cancelled_by as new_cancelled_by,
  status is distinct from lag(status) over w as is_transition
from v window w as (partition by id order by written_at, seq)
"""

INQUIRY_NOTIFICATIONS_SQL = """
with v as (select distinct on (seq) * from booking_versions order by seq),
i as (select *, row_number() over (partition by id order by written_at, seq) as rn
      from v where op = 'insert')
select id as booking_id, barber_id, service_label,
       strftime(start_time + interval 5 hour, '%d.%m %H:%M') as when_text, written_at as created_at
from i where rn = 1
"""

ASSIGN_DEPOSITS_SQL = """
with v as (select distinct on (seq) * from booking_versions order by seq),
c as (select *, lag(status) over (partition by id order by written_at, seq) as old_status from v),
q as (select *, row_number() over (partition by id order by written_at, seq) as rn
      from c where op = 'update' and old_status = 'pending' and status = 'confirmed')
select id as booking_id, written_at as confirmed_at,
       cast(service_price * 0.20 as decimal(18, 2)) as deposit_amount,
       case when service_price is null then 'not_required' else 'pending' end as deposit_status
from q where rn = 1
"""

PENDING_ACKNOWLEDGEMENTS_SQL = """
with v as (select distinct on (seq) * from booking_versions order by seq),
c as (select *, lag(status) over (partition by id order by written_at, seq) as old_status from v),
ev as (
  select id as booking_id, written_at as event_at, 0 as is_clear from c
  where op = 'update' and status is distinct from old_status
    and (status = 'confirmed' or (status = 'cancelled' and cancelled_by is distinct from 'client'))
  union all
  select k.booking_id, k.ts, 1 from commands k join bookings b on b.id = k.booking_id
  where k.action = 'acknowledge' and k.actor_id = b.client_id),
r as (select *, row_number() over (partition by booking_id order by event_at desc, is_clear desc) as rn from ev)
select booking_id, is_clear = 0 as ack_needed, event_at as last_event_at from r where rn = 1
"""

CANCELLATION_NOTICES_SQL = """
with v as (select distinct on (seq) * from booking_versions order by seq),
c as (select *, lag(status) over (partition by id order by written_at, seq) as old_status from v)
select c.seq, c.id as booking_id, c.barber_id, br.telegram_chat_id as chat_id,
  coalesce(nullif(cp.telegram_display_name, ''), nullif(cp.full_name, '')) as client_label, c.start_time
from c join barbers br on br.id = c.barber_id and br.telegram_chat_id is not null
left join client_profiles cp on cp.id = c.client_id
where c.op = 'update' and c.status = 'cancelled' and c.old_status is distinct from 'cancelled'
  and c.cancelled_by = 'client'
"""

MARKS_SQL_PREFIX = """
with m as (
  select c.seq, c.ts, c.actor_id, c.action, c.booking_id, c.price, b.barber_id, b.client_id,
    case when b.id is null then 'not_found'
         when c.actor_id is null or c.actor_id <> b.barber_id then 'not_your_booking'
         when b.status <> 'confirmed' then 'not_confirmed'
         when b.start_time > c.ts then 'too_early' else 'ok' end as static
  from commands c left join bookings b on b.id = c.booking_id
  where c.action in ('complete', 'no_show')
), w as (
  select booking_id, min((ts, seq)) as win from m where static = 'ok' group by booking_id
), o as (
  select m.*, case when w.win is null or (m.ts, m.seq) < w.win then static
                   when (m.ts, m.seq) = w.win then 'ok'
                   when static = 'not_your_booking' then static else 'not_confirmed' end as outcome
  from m left join w using (booking_id)
)
"""

COMPLETE_BOOKINGS_SQL = MARKS_SQL_PREFIX + """
select o.seq, o.booking_id, o.outcome,
  case when outcome = 'ok' then o.price end as service_price,
  case when outcome = 'ok' then o.ts end as completed_at,
  case when outcome = 'ok' then
    case when o.client_id is null then 0
         else cast(coalesce(br.commission_flat, 1000)
                   + round(cast(o.price as decimal(18, 4)) * coalesce(br.commission_percent, 3) / 100, 0) as integer)
    end end as commission_amount
from o left join barbers br on br.id = o.barber_id
where o.action = 'complete'
"""

MARK_NO_SHOWS_SQL = MARKS_SQL_PREFIX + """
select seq, booking_id, client_id, outcome,
  case when outcome = 'ok' and client_id is not null then 500 else 0 end as penalty
from o where action = 'no_show'
"""

PENALTY_TOTALS_SQL = MARKS_SQL_PREFIX + """
, v as (select distinct on (seq) * from booking_versions order by seq),
ch as (select *, lag(status) over (partition by id order by written_at, seq) as old_status from v),
ns as (select client_id, count(*) as n from o where action = 'no_show' and outcome = 'ok' and client_id is not null
       group by client_id),
lc as (select client_id, count(*) as n from ch where op = 'update' and old_status = 'confirmed'
       and status = 'cancelled' and cancelled_by = 'client' and client_id is not null group by client_id)
select c.id as client_id, cast(coalesce(ns.n, 0) as bigint) as no_shows, cast(coalesce(lc.n, 0) as bigint) as late_cancels,
  cast(500 * (coalesce(ns.n, 0) + coalesce(lc.n, 0)) as bigint) as penalty_added
from client_profiles c left join ns on ns.client_id = c.id left join lc on lc.client_id = c.id
"""

DEPOSIT_OUTCOMES_SQL = """
with v as (select distinct on (seq) * from booking_versions order by seq),
c as (select *, lag(status) over w as old_status, lag(deposit_status) over w as old_deposit
      from v window w as (partition by id order by written_at, seq)),
q as (
  select *, case when status = 'no_show' then 'forfeited'
                 when cancelled_by = 'client' then
                   case when start_time - written_at >= interval 24 hour then 'refund_due' else 'forfeited' end
                 else 'refund_due' end as outcome,
    row_number() over (partition by id order by written_at desc, seq desc) as rn
  from c where op = 'update' and status is distinct from old_status
    and status in ('cancelled', 'no_show') and old_deposit = 'paid')
select id as booking_id, status as new_status, outcome as deposit_status, written_at as decided_at from q where rn = 1
"""

SNAPSHOT_BOOKINGS_SQL = """
with s as (
  select *, row_number() over (partition by barber_id, service_key order by updated_at desc nulls last, id desc) as rn
  from services)
select c.seq, c.barber_id, c.client_id, c.start_time, c.service_key,
  case when c.client_id is null then coalesce(c.client_name, '') else p.full_name end as client_name,
  case when c.client_id is null then null else p.phone end as client_phone,
  s.duration_minutes as service_duration_minutes, s.price as service_price,
  case when s.id is null then null when c.service_key like 'custom\\_%' escape '\\' then s.custom_label
       else c.service_key end as service_label
from commands c
left join (select distinct on (id) * from client_profiles) p on p.id = c.client_id
left join s on s.barber_id = c.barber_id and s.service_key = c.service_key and s.rn = 1
where c.action = 'book'
"""

APPLY_BOOKING_VERSIONS_SQL = """
with l as (
  select * from (select *, row_number() over (partition by id order by written_at desc, seq desc) as rn
                 from booking_versions) where rn = 1)
select b.* from bookings b where b.id not in (select id from l)
union all
select id, barber_id, client_id, client_name, client_phone, start_time, status, created_at, service_key,
  service_duration_minutes, service_label, service_price, commission_amount, completed_at,
  last_daily_reminder_date, reminded_3h, cancelled_by, barber_seen_cancellation, client_ack_needed,
  reminded_24h, reminded_2h, deposit_amount, deposit_status, deposit_paid_at, deposit_proof_path, click_trans_id
from l where op <> 'delete'
"""

INSERT_MISSING_BOOKINGS_SQL = """
with l as (
  select * from (select *, row_number() over (partition by id order by written_at desc, seq desc) as rn
                 from booking_versions where id not in (select id from bookings)) where rn = 1)
select b.* from bookings b
union all
select id, barber_id, client_id, client_name, client_phone, start_time, status, created_at, service_key,
  service_duration_minutes, service_label, service_price, commission_amount, completed_at,
  last_daily_reminder_date, reminded_3h, cancelled_by, barber_seen_cancellation, client_ack_needed,
  reminded_24h, reminded_2h, deposit_amount, deposit_status, deposit_paid_at, deposit_proof_path, click_trans_id
from l where op <> 'delete'
"""

CONFORM_BOOKINGS_SQL = """
select id, barber_id, client_id, client_name, client_phone, start_time, coalesce(status, 'pending') as status,
  created_at, service_key, service_duration_minutes, service_label, service_price, commission_amount,
  completed_at, last_daily_reminder_date, coalesce(reminded_3h, false) as reminded_3h, cancelled_by,
  barber_seen_cancellation, coalesce(client_ack_needed, false) as client_ack_needed,
  coalesce(reminded_24h, false) as reminded_24h, coalesce(reminded_2h, false) as reminded_2h, deposit_amount,
  coalesce(deposit_status, 'not_required') as deposit_status, deposit_paid_at, deposit_proof_path, click_trans_id
from bookings
"""

STREAM_BOOKING_EVENTS_SQL = """
with v as (select distinct on (seq) * from booking_versions order by seq),
w as (
  select *,
    max((written_at, seq)) over prev as kept_pos,
    arg_max(status, (written_at, seq)) over prev as old_status
  from v window prev as (partition by id order by seq rows between unbounded preceding and 1 preceding)),
a as (select * from w where kept_pos is null or (written_at, seq) > kept_pos)
select seq, 'booking_inquiry' as kind, id as booking_id, barber_id as recipient_id from a where op = 'insert'
union all
select seq, 'booking_confirmed', id, client_id from a
where op = 'update' and status = 'confirmed' and old_status is distinct from 'confirmed' and client_id is not null
union all
select seq, 'booking_cancelled_by_barber', id, client_id from a
where op = 'update' and status = 'cancelled' and old_status is distinct from 'cancelled'
  and cancelled_by is distinct from 'client' and client_id is not null
union all
select seq, 'cancellation_notice', id, barber_id from a
where op = 'update' and status = 'cancelled' and old_status is distinct from 'cancelled' and cancelled_by = 'client'
  and barber_id in (select id from barbers where telegram_chat_id is not null)
"""
