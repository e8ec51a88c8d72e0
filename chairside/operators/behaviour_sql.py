"""Reference SQL, in DuckDB's dialect, for answers, returns after reminders, retention, readable rows and drift."""

BARBER_ANSWERS_SQL = """
with writes as (select distinct on (seq) * from booking_versions),
ranked as (select *, row_number() over (partition by id order by written_at, seq) k from writes),
asked as (select id, barber_id, written_at from ranked where k = 1 and op = 'insert' and status = 'pending'),
ended as (
  select distinct on (id) id, op, status, cancelled_by, written_at from ranked
  where k > 1 and (op = 'delete' or status <> 'pending') order by id, k
),
answers as (
  select a.barber_id, epoch_us(e.written_at) - epoch_us(a.written_at) took,
    case when e.id is null then 'open' when e.op = 'delete' then 'other' when e.status = 'confirmed' then 'confirmed'
      when e.status <> 'cancelled' then 'other' when e.cancelled_by = 'client' then 'withdrawn' else 'declined' end answer
  from asked a left join ended e using (id)
)
select barber_id, count(*) requests, count(*) filter (answer = 'confirmed') confirmed,
  count(*) filter (answer = 'declined') declined, count(*) filter (answer = 'withdrawn') withdrawn,
  count(*) filter (answer = 'open') open,
  median(took / 6e7) filter (answer in ('confirmed', 'declined')) median_minutes
from answers group by barber_id
"""

REBOOK_RESULTS_SQL = """
with reminders as (
  select n.id, n.created_at, b.client_id, b.barber_id from notifications n
  join bookings b on b.id = n.related_booking_id and b.client_id = n.client_id
  where n.type = 'rebook_reminder' and n.created_at is not null
),
credited as (
  select b.created_at, if(b.status = 'completed', coalesce(b.service_price, 0), 0) paid, (
    select max({'at': r.created_at, 'id': r.id}) from reminders r
    where r.client_id = b.client_id and r.barber_id = b.barber_id and r.created_at < b.created_at
  ).id reminder
  from bookings b where b.status <> 'cancelled' and b.created_at is not null
),
each_one as (
  select r.id, any_value(r.barber_id) barber_id, any_value(r.client_id) client_id, count(c.created_at) n, coalesce(sum(c.paid), 0) paid,
    (epoch_us(min(c.created_at)) - epoch_us(any_value(r.created_at))) / 864e8 as days
  from reminders r left join credited c on c.reminder = r.id group by r.id
)
select barber_id, count(*) reminders, count(distinct client_id) clients, count(*) filter (n > 0) returned,
  sum(n) rebooked, sum(paid) revenue, median(days) median_days
from each_one group by barber_id
"""

CLIENT_RETENTION_SQL = """
with visits as (
  select client_id, cast(date_trunc('month', completed_at + interval 5 hour) as date) as month, coalesce(service_price, 0) paid
  from bookings where status = 'completed' and client_id is not null and completed_at is not null
),
first_month as (select client_id, min(month) cohort from visits group by client_id),
cohorts as (select cohort, count(*) clients from first_month group by cohort),
months as (select cast(unnest(generate_series(min(month), max(month), interval 1 month)) as date) as month from visits)
select c.cohort, m.month, any_value(c.clients), count(distinct v.client_id), count(v.client_id), coalesce(sum(v.paid), 0)
from cohorts c join months m on m.month >= c.cohort
left join (select * from visits join first_month using (client_id)) v on v.cohort = c.cohort and v.month = m.month
group by c.cohort, m.month
"""

ACCESS_AUDIT_SQL = """
with held as (select id barber_id, owner_id from barbers where owner_id is not null),
numbered as (
  select 'barbers' t, row_number() over () r, coalesce(is_published and is_approved, false) p, [id, owner_id] readers from barbers
  union all select 'client_profiles', row_number() over (), false, [id] from client_profiles
  union all select 'owners', row_number() over (), false, [id] from owners
  union all select 'services', row_number() over (), coalesce(is_active, false), [barber_id] from services
  union all select 'notifications', row_number() over (), false, [barber_id, client_id] from notifications
  union all select 'bookings', row_number() over (), false,
    [b.barber_id, b.client_id] || coalesce((select list(owner_id) from held h where h.barber_id = b.barber_id), []) from bookings b
  union all select 'reviews', row_number() over (), coalesce(booking_id in (select id from bookings where status = 'completed'), false),
    coalesce((select list(owner_id) from held h where h.barber_id = v.barber_id), []) from reviews v
),
users as (select distinct id from signups),
hidden as (
  select u.id, x.t, count(*) n from (select distinct t, r, unnest(readers) reader from numbered where not p) x
  join users u on u.id = x.reader group by all
),
shown as (select t, count(*) n from numbered where p group by t),
open as (select id, t, n from (select id from users union all select 'anonymous') cross join shown)
select coalesce(o.id, h.id), coalesce(o.t, h.t), coalesce(o.n, 0), coalesce(h.n, 0)
from open o full join hidden h on h.id = o.id and h.t = o.t
"""

BOOKING_DRIFT_SQL = """
with latest as (select distinct on (id) * from booking_versions order by id, written_at desc, seq desc),
compared as (
  select coalesce(b.id, v.id) booking_id, b.id bid, v.id vid, v.op,
    list_filter([""" + ", ".join(
    f"if(b.{c} is distinct from v.{c}, '{c}', null)"
    for c in (
        "barber_id client_id client_name client_phone start_time status created_at service_key service_duration_minutes "
        "service_label service_price commission_amount completed_at last_daily_reminder_date reminded_3h cancelled_by "
        "barber_seen_cancellation client_ack_needed reminded_24h reminded_2h deposit_amount deposit_status deposit_paid_at "
        "deposit_proof_path click_trans_id"
    ).split()
) + """], lambda x: x is not null) differing
  from bookings b full join latest v on b.id = v.id
)
select booking_id, finding, if(finding = 'differs', differing, []) from (
  select *, case when vid is null then 'unlogged' when op = 'delete' then if(bid is null, null, 'undeleted')
    when bid is null then 'missing' when len(differing) > 0 then 'differs' end finding from compared
) where finding is not null
"""
