"""Column expressions shared by the operators.

All of them are built from Spark's native functions so that they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the marketplace's local clock (Asia/Tashkent, UTC+5, no daylight saving).
LOCAL_ZONE = "Asia/Tashkent"

# Whitespace as a browser's String.trim sees it: ASCII space and controls,
# Unicode spaces and separators, and the byte-order mark.
_WS = r"[\s\p{Z}\x{FEFF}\x{0085}]"


def utrim(col: Column) -> Column:
    """Trim whitespace, Unicode spaces included, at both ends only."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def is_blank(col: Column) -> Column:
    """True when the value is null or holds only whitespace."""
    return col.isNull() | (utrim(col) == F.lit(""))


def html_escape(col: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` for chat HTML, ampersand first."""
    return F.replace(
        F.replace(F.replace(col, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
        F.lit(">"),
        F.lit("&gt;"),
    )


def local_time(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time of a UTC instant in ``zone``, as a timestamp."""
    return F.from_utc_timestamp(ts, zone)


def local_when_text(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Start time as the inbox shows it: local ``dd.MM HH:mm``, 24-hour clock."""
    return F.date_format(local_time(ts, zone), "dd.MM HH:mm")


def local_date(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    return F.to_date(local_time(ts, zone))


def utc_midnight(ts: Column) -> Column:
    """Midnight UTC of the day holding ``ts`` (session zone is pinned to UTC)."""
    return F.date_trunc("day", ts)


def plain_number_text(num: Column) -> Column:
    """Print a number in its shortest plain decimal form: 10000.00 gives '10000'."""
    text = num.cast("decimal(38,10)").cast("string")
    stripped = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(stripped, r"\.$", "")


def leading_int(text: Column) -> Column:
    """Integer at the start of a text, after leading blanks, else null (parseInt)."""
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def leading_float(text: Column) -> Column:
    """Number at the start of a text, else null (parseFloat)."""
    pattern = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    num = F.regexp_extract(text, pattern, 1)
    return F.when(num != "", num.try_cast("double"))


def weekday_name(ts_local: Column) -> Column:
    """Three-letter English weekday ('Mon'..'Sun') of a local timestamp or date."""
    return F.date_format(ts_local, "EEE")


def ts_lit(value) -> Column:
    """A timestamp literal read in the session zone (pinned to UTC).

    Going through text avoids the Python process's own zone, which a naive
    ``datetime`` would otherwise pass through on its way to the JVM.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_lit(value) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")
