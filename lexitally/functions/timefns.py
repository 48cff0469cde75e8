"""Time helpers that do not depend on the session time zone.

Reports bucket rows by UTC calendar day. ``to_date`` on a timestamp uses the
session time zone, so these functions work from microseconds since the epoch
instead, which gives the same answer under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName, to_col

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000

# ISO-8601 date-time text that names its own offset: "...Z", "...+02:00",
# "...-0500" or "...+02".
_HAS_OFFSET = "[T ][0-9:.,]+(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    micros = F.unix_micros(to_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_start(day: ColumnOrName) -> Column:
    """Timestamp of midnight UTC starting the given date."""
    micros = F.unix_date(to_col(day)).cast("long") * F.lit(MICROS_PER_DAY)
    return F.timestamp_micros(micros)


def micros_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """``later - earlier`` in microseconds (negative when ``later`` is
    earlier), NULL when either side is NULL."""
    return F.unix_micros(to_col(later)) - F.unix_micros(to_col(earlier))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse ISO-8601 date-time text into a timestamp.

    Text with an offset (``Z``, ``+02:00``) is read at that offset. Text
    without one is taken as UTC, whatever the session time zone. A date alone
    is its midnight, and seconds may be left out. Anything that does not parse
    gives NULL rather than an error.
    """
    t = F.regexp_replace(F.trim(to_col(text)), r"^(\d{4}-\d{2}-\d{2})$", "$1T00:00")
    t = F.regexp_replace(t, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?![:\d])", "$1:00")
    with_zone = F.when(t.rlike(_HAS_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return with_zone.try_cast("timestamp")
