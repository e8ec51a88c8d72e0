"""Reference SQL, in DuckDB's dialect, for payment-callback parsing."""


def _json_text(name: str) -> str:
    # JSON numbers in shortest plain form; other values as text.
    return (
        f"case json_type(j, '$.{name}') "
        f"when 'DOUBLE' then regexp_replace(regexp_replace(cast(cast(json_extract(j, '$.{name}') as decimal(38, 10)) "
        f"as varchar), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '') "
        f"else json_extract_string(j, '$.{name}') end"
    )


def _form_text(name: str) -> str:
    # Last value of the key in the form, '+' and %-escapes decoded.
    return (
        f"list_last(list_transform(list_filter(pairs, lambda x: x.k = '{name}'), lambda x: x.v))"
    )


_FIELDS = ["click_trans_id", "service_id", "merchant_trans_id", "merchant_prepare_id", "action", "sign_time",
           "sign_string", "amount", "error"]

PARSE_PAYMENT_CALLBACKS_SQL = (
    """
with b as (
  select seq, received_at, coalesce(content_type, '') as ct, body from payment_callbacks),
k as (
  select *, contains(ct, 'application/json') as is_json,
    not contains(ct, 'application/json') and contains(ct, 'application/x-www-form-urlencoded') as is_form,
    case when contains(ct, 'application/json') then try_cast(body as json) end as j
  from b),
p as (
  select *, is_json and coalesce(json_type(j) = 'OBJECT', false) as json_ok,
    case when is_form then list_transform(
      list_filter(string_split(body, '&'), lambda x: x <> ''),
      lambda x: {'k': url_decode(replace(split_part(x, '=', 1), '+', ' ')),
                 'v': case when position('=' in x) > 0
                           then url_decode(replace(substr(x, position('=' in x) + 1), '+', ' ')) else '' end})
    end as pairs
  from k),
f as (
  select seq, received_at, json_ok or is_form as parsed, """
    + ",\n    ".join(
        f"case when json_ok then {_json_text(n)} when is_form then {_form_text(n)} end as {n}" for n in _FIELDS
    )
    + """
  from p)
select seq, received_at, parsed,
  case when parsed then coalesce(click_trans_id, '') end as click_trans_id,
  case when parsed then coalesce(service_id, '') end as service_id,
  case when parsed then coalesce(merchant_trans_id, '') end as merchant_trans_id,
  case when parsed then coalesce(merchant_prepare_id, '') end as merchant_prepare_id,
  case when parsed then case when amount is null then 0.0 else try_cast(nullif(regexp_extract(amount,
    '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') as double) end end as amount,
  case when parsed then coalesce(action, '') end as action,
  case when parsed then coalesce(sign_time, '') end as sign_time,
  case when parsed then coalesce(sign_string, '') end as sign_string,
  case when parsed then case when error is null then 0 else try_cast(nullif(regexp_extract(error,
    '^\\s*([+-]?[0-9]+)', 1), '') as integer) end end as error
from f
"""
)

# The data set's signing secret, as the parse-and-verify statements expect it.
SIGNING_SECRET = "demo-sign-secret-41"

VERIFY_CALLBACKS_SQL = (
    "with p as (" + PARSE_PAYMENT_CALLBACKS_SQL + """)
select seq, coalesce(parsed and amount is not null and sign_string = md5(
  click_trans_id || service_id || '""" + SIGNING_SECRET + """' || merchant_trans_id ||
  case when action = '0' then '' else merchant_prepare_id end ||
  regexp_replace(regexp_replace(cast(cast(amount as decimal(38, 10)) as varchar), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '') ||
  action || sign_time), false) as valid
from p
"""
)

_SETTLED = (
    "with p as (" + PARSE_PAYMENT_CALLBACKS_SQL + "), v as (" + VERIFY_CALLBACKS_SQL + """),
b as (select distinct on (id) id, deposit_amount, deposit_status, deposit_paid_at from bookings),
s as (
  select p.*, v.valid, b.id is not null as known, b.deposit_status as stored_status,
    b.deposit_paid_at as stored_paid_at,
    case when not p.parsed then -6 when not v.valid then -1 when b.id is null then -6
         when floor(coalesce(cast(b.deposit_amount as double), 0) * 100 + 0.5) <> floor(p.amount * 100 + 0.5) then -2
         when p.action = '1' and p.error < 0 then -9
         when p.action in ('0', '1') then 0 else -3 end as static
  from p join v using (seq) left join b on b.id = p.merchant_trans_id),
fp as (
  select merchant_trans_id, min((received_at, seq)) as paid_pos from s
  where static = 0 and action = '1' group by merchant_trans_id),
settled as (
  select s.*, case when fp.paid_pos is not null and (s.received_at, s.seq) > fp.paid_pos
                        and s.action in ('0', '1') and s.static in (0, -9) then -4 else s.static end as code
  from s left join fp using (merchant_trans_id))
"""
)

SETTLE_CALLBACKS_SQL = _SETTLED + """
select seq, case when parsed then merchant_trans_id end as booking_id, action, cast(code as integer) as code
from settled
"""

DEPOSIT_SNAPSHOT_SQL = _SETTLED + """
select merchant_trans_id as booking_id, arg_max(click_trans_id, (received_at, seq)) as click_trans_id,
  case when bool_or(action = '1') then 'paid' else any_value(stored_status) end as deposit_status,
  coalesce(min(case when action = '1' then received_at end), any_value(stored_paid_at)) as deposit_paid_at
from settled where code = 0 group by merchant_trans_id
"""

PAYMENT_RECONCILIATION_REPORT_SQL = _SETTLED + """
select cast(code as integer) as code, count(*) as callbacks,
  count(distinct case when parsed then merchant_trans_id end) as bookings
from settled group by code
"""
