"""Parsers against plain Python readings of the same raw text.

The models use the standard library (json, urllib, hashlib) the way a
request handler would; the Spark jobs must agree row for row.
"""

from __future__ import annotations

import hashlib
import json
import re
from urllib.parse import unquote_plus

import pandas as pd
import pytest
from chairside.operators import linking as K
from chairside.sources.tables import read_table

SECRET = "demo-sign-secret-41"
WS = "\\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff\u0085"


def trim(s: str) -> str:
    return re.sub(f"^[{WS}]+|[{WS}]+$", "", s)


def js_text(v) -> str | None:
    """A JSON value as a browser's String() prints it (numbers shortest)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        f = float(v)
        if f.is_integer() and abs(f) < 1e21:
            return str(int(f))
        return repr(f)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def form_fields(body: str) -> dict:
    out = {}
    for pair in body.split("&"):
        if not pair:
            continue
        k, _, v = pair.partition("=")
        out[unquote_plus(k)] = unquote_plus(v)
    return out


def parse_float(s):
    m = re.match(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", s)
    return float(m.group(1)) if m else None


def parse_int(s):
    m = re.match(r"^\s*([+-]?[0-9]+)", s)
    return int(m.group(1)) if m else None


def callback_model(row: dict) -> tuple:
    ct = row["content_type"] or ""
    fields = None
    if "application/json" in ct:
        try:
            v = json.loads(row["body"])
            fields = {k: js_text(x) for k, x in v.items()} if isinstance(v, dict) else None
        except ValueError:
            fields = None
    elif "application/x-www-form-urlencoded" in ct:
        fields = form_fields(row["body"])
    if fields is None:
        return (row["seq"], False, False)

    def g(k: str) -> str:
        return fields.get(k) if fields.get(k) is not None else ""

    amount = 0.0 if fields.get("amount") is None else parse_float(fields["amount"])
    if amount is None:
        return (row["seq"], True, False)
    amount_text = str(int(amount)) if amount.is_integer() else repr(amount)
    prep = "" if g("action") == "0" else g("merchant_prepare_id")
    text = f"{g('click_trans_id')}{g('service_id')}{SECRET}{g('merchant_trans_id')}{prep}{amount_text}{g('action')}{g('sign_time')}"
    return (row["seq"], True, g("sign_string") == hashlib.md5(text.encode()).hexdigest())


def records(df: pd.DataFrame) -> list[dict]:
    return df.astype(object).where(pd.notna(df), None).to_dict("records")


def chat_model(row: dict):
    try:
        v = json.loads(row["payload"])
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None
    msg = v.get("message")
    if not isinstance(msg, dict):
        return None
    text = msg.get("text")
    chat = (msg.get("chat") or {}).get("id") if isinstance(msg.get("chat"), dict) else None
    if not isinstance(text, str) or text == "" or not isinstance(chat, int) or chat == 0:
        return None
    m = re.match(f"^/start[{WS}]+([^{WS}]+)", text)
    if m:
        kind, code = "start", m.group(1).upper()
    elif text.startswith("/"):
        kind, code = "command", None
    else:
        kind, code = "name_reply", None
    uid = v.get("update_id") if isinstance(v.get("update_id"), int) else None
    return (row["seq"], uid, chat, text, kind, code)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_chat_updates_parse(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    raw = read_table(spark, d, "chat_updates")
    got = {(r.seq, r.update_id, r.chat_id, r.text, r.kind, r.code) for r in K.parse_chat_updates(raw).collect()}
    want = {m for m in (chat_model(r) for r in records(raw.toPandas())) if m is not None}
    assert got == want


def test_new_chat_updates_and_rerun(spark, sf_dir):
    raw = read_table(spark, sf_dir, "chat_updates")
    first: dict[int, tuple] = {}
    for r in sorted(records(raw.toPandas()), key=lambda r: r["seq"]):
        try:
            v = json.loads(r["payload"])
        except ValueError:
            continue
        uid = v.get("update_id") if isinstance(v, dict) else None
        if isinstance(uid, int) and uid > 0 and uid not in first:
            first[uid] = (uid, r["seq"], r["payload"])
    top = max(first)
    want = {(*t, top) for t in first.values()}
    got = {tuple(r) for r in K.new_chat_updates(raw, 0).collect()}
    assert got == want
    assert K.new_chat_updates(raw, top).count() == 0


def signup_model(row: dict):
    raw = row["raw_user_meta_data"]
    try:
        meta = {} if raw is None else json.loads(raw)
    except ValueError:
        return (row["id"], "none")
    if not isinstance(meta, dict):
        return (row["id"], "none")
    role = meta.get("role")
    if role not in ("barber", "client", "owner"):
        return (row["id"], "none")
    if role == "barber":
        y = meta.get("years_experience")
        if y is not None:
            t = js_text(y)
            if t != "" and not re.fullmatch(r"\s*[+-]?[0-9]+\s*", t):
                return (row["id"], "none")
        if "specialties" in meta and not isinstance(meta["specialties"], list):
            return (row["id"], "none")
    return (row["id"], role)


def normalized_model(row: dict):
    raw = row["raw_user_meta_data"]
    try:
        meta = {} if raw is None else json.loads(raw)
    except ValueError:
        meta = {}
    if not isinstance(meta, dict):
        meta = {}
    t = {k: trim(js_text(v)) if js_text(v) is not None else None for k, v in meta.items()}
    role = t.get("role")
    role = role if role in ("barber", "client", "owner") else "barber"
    handle = t.get("telegram_username")
    return (
        row["id"], role, t.get("full_name") or "", t.get("phone") or "",
        handle if handle else None, t.get("shop_name") if role == "owner" else None,
    )


def test_chat_fields_need_json_types(spark):
    # Made-up chat updates with wrongly typed fields.
    rows = [
        (1, "2026-01-01 00:00:00", "webhook", '{"update_id": "7", "message": {"chat": {"id": 5}, "text": "hi"}}'),
        (2, "2026-01-01 00:00:01", "webhook", '{"update_id": 8, "message": {"chat": {"id": "5"}, "text": "hi"}}'),
        (3, "2026-01-01 00:00:02", "webhook", '{"update_id": 9, "message": {"chat": {"id": 5}, "text": 12}}'),
        (4, "2026-01-01 00:00:03", "webhook", '{"update_id": 10, "message": {"chat": {"id": 5}, "text": "/start  ab12"}}'),
        (5, "2026-01-01 00:00:04", "webhook", '{"update_id": 11, "edited_message": {"chat": {"id": 5}, "text": "x"}}'),
    ]
    df = spark.createDataFrame(rows, "seq long, received_at string, source string, payload string").selectExpr(
        "seq", "cast(received_at as timestamp) as received_at", "source", "payload"
    )
    got = {r.seq: (r.update_id, r.kind, r.code) for r in K.parse_chat_updates(df).collect()}
    assert got == {1: (None, "name_reply", None), 4: (10, "start", "AB12")}
    assert {r.update_id for r in K.new_chat_updates(df, 0).collect()} == {8, 9, 10, 11}
