"""Reference SQL, in DuckDB's dialect, for the reporting jobs."""

COMMISSION_OWED_SQL = """
select br.id as barber_id,
  cast(count(b.id) as bigint) as bookings_counted,
  cast(coalesce(sum(coalesce(b.commission_amount, 0)), 0) as bigint) as owed
from barbers br left join bookings b on b.barber_id = br.id and b.status = 'completed'
  and (br.last_settled_at is null or b.completed_at > br.last_settled_at)
group by br.id
"""

MAP_PINS_SQL = """
select id as barber_id, full_name, latitude, longitude from barbers
where is_published and is_approved and latitude is not null and longitude is not null and is_location_verified
"""

PUBLIC_REVIEWS_SQL = """
select r.id as review_id, r.booking_id, r.barber_id, r.rating, r.comment, r.created_at
from reviews r where r.booking_id in (select id from bookings where status = 'completed')
"""

REVIEWABLE_BOOKINGS_SQL = """
select b.id as booking_id, b.client_id, b.barber_id, b.completed_at from bookings b
where b.status = 'completed' and b.client_id is not null
  and not exists (select 1 from reviews r where r.booking_id = b.id)
"""

APPROVE_BACKLOG_SQL = """
select id as barber_id,
  case when is_approved = false and is_rejected is not true then true else is_approved end as is_approved,
  coalesce(is_approved = false and is_rejected is not true, false) as changed
from barbers
"""

OWNER_ROLLUP_SQL = """
with ids as (
  select id as barber_id from barbers union select barber_id from bookings union select barber_id from reviews
), bk as (
  select barber_id, count(*) as n, count(*) filter (where status = 'completed') as done,
         sum(case when status = 'completed' then coalesce(service_price, 0) end) as rev
  from bookings group by barber_id
), rv as (
  select barber_id, count(*) as n, sum(rating) as rs, count(rating) as rn from reviews group by barber_id
), m as (
  select ids.barber_id, br.owner_id, coalesce(bk.n, 0) as n, coalesce(bk.done, 0) as done,
         coalesce(bk.rev, 0) as rev, coalesce(rv.n, 0) as rvn, rv.rs, rv.rn
  from ids left join bk on bk.barber_id is not distinct from ids.barber_id
  left join rv on rv.barber_id is not distinct from ids.barber_id
  left join barbers br on br.id = ids.barber_id
)
select case grouping(owner_id, barber_id) when 0 then 'barber' when 1 then 'owner' else 'platform' end as level,
  owner_id, barber_id, cast(sum(n) as bigint) as bookings, cast(sum(done) as bigint) as completed,
  cast(sum(rev) as bigint) as revenue, cast(sum(rvn) as bigint) as reviews,
  case when sum(rn) > 0 then sum(rs) / sum(rn) end as mean_rating
from m group by rollup (owner_id, barber_id)
having grouping(owner_id, barber_id) <> 0 or barber_id is not null
"""

CHECKIN_STREAKS_SQL = """
with d as (
  select distinct actor_id as client_id, cast(ts + interval 5 hour as date) as day
  from commands where action = 'checkin' and actor_id in (select id from client_profiles)
), r as (select *, day - cast(row_number() over (partition by client_id order by day) as integer) as run from d),
agg as (select client_id, count(*) as n, max(day) as last_day, arg_max(run, day) as last_run from r group by client_id)
select a.client_id, cast(a.n as bigint) as checkin_days,
  cast((select count(*) from r where r.client_id = a.client_id and r.run = a.last_run) as integer) as current_streak,
  a.last_day as last_checkin_date, cast(10 * a.n as bigint) as bonus_points,
  cast(10 * a.n - (select max(penalty_points) from client_profiles c where c.id = a.client_id) as bigint) as net_points
from agg a
"""

AVAILABLE_SLOTS_SQL = """
with h as (
  select id as barber_id, coalesce(work_days, []) as work_days, coalesce(work_start, 540) as ws,
         coalesce(work_end, 1200) as we, coalesce(slot_duration_minutes, 30) as slot
  from barbers),
d as (select unnest(generate_series(date '2026-02-16', date '2026-02-22', interval 1 day))::date as slot_date),
s as (
  select h.barber_id, d.slot_date, unnest(generate_series(h.ws, h.we - h.slot, h.slot)) as minute
  from h, d
  where h.slot > 0 and h.ws < h.we and h.we - h.slot >= h.ws
    and list_contains(h.work_days, strftime(d.slot_date, '%a')))
select barber_id, slot_date, slot_date + to_minutes(minute::bigint) - interval 5 hour as slot_start from s
where not exists (select 1 from bookings b where b.barber_id = s.barber_id and b.status in ('pending', 'confirmed')
                  and b.start_time = s.slot_date + to_minutes(s.minute::bigint) - interval 5 hour)
"""

AVAILABLE_NOW_SQL = """
with h as (
  select id as barber_id, coalesce(work_days, []) as work_days, coalesce(work_start, 540) as ws,
         coalesce(work_end, 1200) as we from barbers),
w as (
  select barber_id, list_contains(work_days, 'Sun') and 840 >= ws and 840 < we as working from h),
busy as (
  select distinct barber_id from bookings where status in ('pending', 'confirmed')
    and start_time <= timestamp '2026-02-15 09:00:00'
    and start_time + to_minutes(coalesce(service_duration_minutes, 30)) > timestamp '2026-02-15 09:00:00')
select w.barber_id, w.working, busy.barber_id is not null as busy,
       w.working and busy.barber_id is null as available
from w left join busy using (barber_id)
"""

GO_LIVE_READINESS_SQL = """
select id as barber_id,
  list_filter([
    case when latitude is null or longitude is null or is_location_verified is not true then 'location' end,
    case when full_name is null or trim(full_name) = '' then 'name' end,
    case when phone is null or trim(phone) = '' then 'phone' end,
    case when avatar_url is null or trim(avatar_url) = '' then 'photo' end], lambda x: x is not null) as missing,
  len(list_filter([
    case when latitude is null or longitude is null or is_location_verified is not true then 'location' end,
    case when full_name is null or trim(full_name) = '' then 'name' end,
    case when phone is null or trim(phone) = '' then 'phone' end,
    case when avatar_url is null or trim(avatar_url) = '' then 'photo' end], lambda x: x is not null)) = 0 as ready
from barbers
"""

PUBLIC_DIRECTORY_SQL = """
select b.id as barber_id, b.full_name, b.district, b.latitude, b.longitude,
  coalesce((select list_sort(list(s.service_key)) from services s where s.barber_id = b.id and s.is_active), [])
    as services,
  (select min(s.price) from services s where s.barber_id = b.id and s.is_active) as min_price
from barbers b where b.is_published and b.is_approved
"""

OWNER_DASHBOARD_SQL = """
with bk as (
  select barber_id, count(*) as n, count(*) filter (where status = 'completed') as done,
         sum(case when status = 'completed' then coalesce(service_price, 0) end) as rev
  from bookings group by barber_id),
rv as (select barber_id, sum(rating) as rs, count(rating) as rn from reviews group by barber_id),
owed as (
  select br.id as barber_id, coalesce(sum(coalesce(b.commission_amount, 0)), 0) as owed
  from barbers br left join bookings b on b.barber_id = br.id and b.status = 'completed'
    and (br.last_settled_at is null or b.completed_at > br.last_settled_at)
  group by br.id),
per as (
  select br.owner_id, count(*) as barbers, sum(coalesce(bk.n, 0)) as n, sum(coalesce(bk.done, 0)) as done,
    sum(coalesce(bk.rev, 0)) as rev, sum(rv.rs) as rs, sum(rv.rn) as rn, sum(owed.owed) as owed
  from barbers br left join bk on bk.barber_id = br.id left join rv on rv.barber_id = br.id
  left join owed on owed.barber_id = br.id
  where br.owner_id is not null group by br.owner_id)
select o.id as owner_id, cast(coalesce(p.barbers, 0) as bigint) as barbers, cast(coalesce(p.n, 0) as bigint) as bookings,
  cast(coalesce(p.done, 0) as bigint) as completed, cast(coalesce(p.rev, 0) as bigint) as revenue,
  case when p.rn > 0 then p.rs / p.rn end as mean_rating, cast(coalesce(p.owed, 0) as bigint) as commission_owed
from owners o left join per p on p.owner_id = o.id
"""

MODERATION_QUEUES_SQL = """
with q as (
  select 'approval' as queue, id as barber_id, created_at from barbers
    where is_approved = false and is_rejected is not true
  union all
  select 'location', id, created_at from barbers
    where latitude is not null and longitude is not null and is_location_verified is not true
      and is_rejected is not true)
select queue, barber_id,
  cast(row_number() over (partition by queue order by created_at nulls last, barber_id) as integer) as position,
  created_at
from q
"""
