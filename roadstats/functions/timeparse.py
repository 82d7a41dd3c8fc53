"""Event-time parsing and UTC calendar fields.

Event times arrive as text. The accepted grammar is ISO-8601: ``yyyy``,
``yyyy-MM`` or ``yyyy-MM-dd``; a full date may be followed by ``T`` or a space
and ``HH:mm:ss`` with an optional fraction and an optional zone ``Z`` or
``+hh:mm``/``-hh:mm``. Missing date parts take their lowest value and a missing
zone means UTC. Anything else, and impossible dates, parse to null.

The text is first rewritten into a canonical form that always carries an
explicit zone, so the result never depends on the session time zone. Calendar
fields (hour start, date, hour of day, weekday) are derived from epoch
microseconds for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_PATTERN = (
    r"^\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?)?)?\z"
)
# A strict wire timestamp: full date, 'T', time, optional fraction, mandatory zone.
WIRE_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text to a TIMESTAMP instant; null when not in the grammar.

    One regular expression checks the grammar; the canonical form is then
    built with plain string functions (the accepted shapes have fixed
    lengths), so a row costs a single regex evaluation.
    """
    t = _col(text)
    n = F.length(t)
    has_zone = (F.substring(t, -1, 1) == "Z") | F.substring(t, -6, 1).isin("+", "-")
    date_time = F.concat(
        F.substring(t, 1, 10),
        F.lit("T"),
        F.substring(t, F.lit(12), n),
        F.when(has_zone, F.lit("")).otherwise(F.lit("Z")),
    )
    canonical = (
        F.when(n == 4, F.concat(t, F.lit("-01-01T00:00:00Z")))
        .when(n == 7, F.concat(t, F.lit("-01T00:00:00Z")))
        .when(n == 10, F.concat(t, F.lit("T00:00:00Z")))
        .otherwise(date_time)
    )
    return F.when(t.rlike(ISO_INSTANT_PATTERN), canonical.try_cast("timestamp"))


def is_wire_timestamp(text: Column | str) -> Column:
    """True when text is a full date-time with a zone that names a real instant."""
    t = _col(text)
    return F.coalesce(
        t.rlike(WIRE_TIMESTAMP_PATTERN) & t.try_cast("timestamp").isNotNull(), F.lit(False)
    )


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding the instant."""
    um = epoch_micros(ts)
    return F.timestamp_micros(um - F.pmod(um, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of the instant, as DATE."""
    um = epoch_micros(ts)
    days = ((um - F.pmod(um, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_dt(ts: Column | str) -> Column:
    """UTC date as ``yyyy-MM-dd`` text."""
    return utc_date(ts).cast("string")


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_text(ts: Column | str) -> Column:
    """UTC hour of day as two-digit text, '00' to '23'."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of the week of the UTC date, 1 = Monday to 7 = Sunday."""
    return F.weekday(utc_date(ts)) + 1


def day_type(ts: Column | str) -> Column:
    """'weekend' for a UTC Saturday or Sunday, else 'weekday' (null included)."""
    return F.when(iso_weekday(ts) >= 6, F.lit("weekend")).otherwise(F.lit("weekday"))


def hour_literal(text: str) -> Column:
    """A UTC instant literal from ``yyyy-MM-dd HH:mm`` text."""
    return parse_instant(F.lit(text.replace(" ", "T") + ":00Z"))
