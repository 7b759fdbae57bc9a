"""Date and time expressions that do not depend on the session time zone.

Event times are instants.  Converting them with ``to_date`` would use the
session time zone, so the UTC calendar date is computed from the epoch
microseconds instead, which is exact, zone-free and stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400

# Event time text accepted by the traffic parser: ISO 8601 with exactly three
# fraction digits and a literal Z, e.g. 2025-01-05T07:45:57.596Z.
STRICT_EVENT_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
STRICT_EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp column, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d) -> Column:
    """First day of the month of a date column."""
    return F.trunc(_col(d), "month")


def epoch_seconds(d) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to midnight of a date, as bigint."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(SECONDS_PER_DAY)


def strict_utc_timestamp(text) -> Column:
    """Parse ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` as a UTC instant; anything else is NULL.

    The regular expression rejects forms the lenient parser would accept (two
    fraction digits, six fraction digits, a space separator, epoch numbers).
    """
    t = _col(text)
    return F.when(
        t.rlike(STRICT_EVENT_TIME_REGEX),
        F.try_to_timestamp(t, F.lit(STRICT_EVENT_TIME_PATTERN)),
    )


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (both dates)."""
    return F.datediff(_col(later), _col(earlier))
