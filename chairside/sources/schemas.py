"""Declared schemas of the marketplace tables.

Every table is read with one of these ``StructType`` values and never with
schema inference, so an older file that lacks a column still loads (the
column reads as null and the conformers fill its default) and a file whose
types disagree fails loudly at scan time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()
I = IntegerType()
L = LongType()
B = BooleanType()
TS = TimestampType()
D = DateType()
DBL = DoubleType()
MONEY = DecimalType(18, 2)
PERCENT = DecimalType(7, 4)
STRINGS = ArrayType(StringType())


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SIGNUPS = _struct(("id", S), ("email", S), ("raw_user_meta_data", S), ("created_at", TS))

BARBERS = _struct(
    ("id", S), ("full_name", S), ("phone", S), ("district", S), ("bio", S),
    ("specialties", STRINGS), ("years_experience", I), ("avatar_url", S),
    ("is_published", B), ("created_at", TS), ("updated_at", TS),
    ("work_days", STRINGS), ("work_start", I), ("work_end", I),
    ("slot_duration_minutes", I), ("is_approved", B), ("is_rejected", B),
    ("latitude", DBL), ("longitude", DBL), ("shop_name", S),
    ("is_location_verified", B), ("auto_reminders_enabled", B),
    ("auto_reminder_days", I), ("telegram_chat_id", L), ("telegram_username", S),
    ("telegram_display_name", S), ("owner_id", S), ("owner_link_code", S),
    ("commission_flat", I), ("commission_percent", PERCENT), ("last_settled_at", TS),
)

CLIENT_PROFILES = _struct(
    ("id", S), ("full_name", S), ("phone", S), ("telegram_chat_id", L),
    ("telegram_username", S), ("telegram_display_name", S), ("checkin_streak", I),
    ("last_checkin_date", D), ("checkin_bonus_points", I), ("penalty_points", I),
    ("created_at", TS), ("updated_at", TS),
)

OWNERS = _struct(("id", S), ("full_name", S), ("shop_name", S), ("created_at", TS))

SERVICES = _struct(
    ("id", S), ("barber_id", S), ("service_key", S), ("duration_minutes", I),
    ("is_active", B), ("price", I), ("custom_label", S), ("created_at", TS),
    ("updated_at", TS),
)

BOOKING_FIELDS: list[tuple[str, object]] = [
    ("id", S), ("barber_id", S), ("client_id", S), ("client_name", S),
    ("client_phone", S), ("start_time", TS), ("status", S), ("created_at", TS),
    ("service_key", S), ("service_duration_minutes", I), ("service_label", S),
    ("service_price", I), ("commission_amount", I), ("completed_at", TS),
    ("last_daily_reminder_date", D), ("reminded_3h", B), ("cancelled_by", S),
    ("barber_seen_cancellation", B), ("client_ack_needed", B), ("reminded_24h", B),
    ("reminded_2h", B), ("deposit_amount", MONEY), ("deposit_status", S),
    ("deposit_paid_at", TS), ("deposit_proof_path", S), ("click_trans_id", S),
]
BOOKINGS = _struct(*BOOKING_FIELDS)
BOOKING_COLUMNS = [name for name, _ in BOOKING_FIELDS]

BOOKING_VERSIONS = _struct(("seq", L), ("written_at", TS), ("op", S), *BOOKING_FIELDS)

COMMANDS = _struct(
    ("seq", L), ("ts", TS), ("actor_id", S), ("action", S), ("booking_id", S),
    ("barber_id", S), ("client_id", S), ("start_time", TS), ("service_key", S),
    ("client_name", S), ("price", I), ("code", S), ("role", S), ("endpoint", S),
    ("p256dh", S), ("auth_key", S), ("user_agent", S),
)

PAYMENT_CALLBACKS = _struct(("seq", L), ("received_at", TS), ("content_type", S), ("body", S))

CHAT_UPDATES = _struct(("seq", L), ("received_at", TS), ("source", S), ("payload", S))

NOTIFICATIONS = _struct(
    ("id", S), ("client_id", S), ("barber_id", S), ("type", S),
    ("related_booking_id", S), ("message", S), ("is_read", B), ("created_at", TS),
)

REVIEWS = _struct(
    ("id", S), ("booking_id", S), ("client_id", S), ("barber_id", S),
    ("rating", I), ("comment", S), ("created_at", TS),
)

TABLES: dict[str, StructType] = {
    "signups": SIGNUPS,
    "barbers": BARBERS,
    "client_profiles": CLIENT_PROFILES,
    "owners": OWNERS,
    "services": SERVICES,
    "bookings": BOOKINGS,
    "booking_versions": BOOKING_VERSIONS,
    "commands": COMMANDS,
    "payment_callbacks": PAYMENT_CALLBACKS,
    "chat_updates": CHAT_UPDATES,
    "notifications": NOTIFICATIONS,
    "reviews": REVIEWS,
}

# Status vocabularies enforced by CHECK rules.
BOOKING_STATUSES = ["pending", "confirmed", "cancelled", "completed", "no_show"]
ACTIVE_STATUSES = ["pending", "confirmed"]
DEPOSIT_STATUSES = ["not_required", "pending", "paid", "refund_due", "refunded", "forfeited"]
FIXED_SERVICE_KEYS = ["haircut", "beard_trim", "haircut_beard", "kids_haircut", "lineup", "coloring"]
NOTIFICATION_TYPES = [
    "booking_inquiry", "booking_confirmed", "booking_cancelled_by_barber", "rebook_reminder",
]
