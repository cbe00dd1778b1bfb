"""Publication-time parsing and UTC calendar features.

All functions are independent of ``spark.sql.session.timeZone``: text without
a zone is read as UTC, and hour, weekday and date are computed from epoch
microseconds rather than from the session's wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted publication-time forms: a date, or a date and a time joined by "T"
# or a space, with optional fractional seconds and an optional "Z" or +hh:mm /
# -hh:mm offset. Anything else is unparsable.
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """The UTC instant a publication-time text denotes, or NULL.

    The strict pattern guard rejects forms that a plain cast would accept (a
    bare year, one-digit months); ``try_cast`` then rejects impossible dates
    such as month 13 without failing the query. Fractions are kept to the
    microsecond.
    """
    t = _col(text)
    normalized = (
        F.when(t.rlike(DATE_ONLY), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(DATE_TIME) & t.rlike(HAS_ZONE), t)
        .when(t.rlike(DATE_TIME), F.concat(t, F.lit("Z")))
    )
    return normalized.try_cast("timestamp")


def wall_clock(ts: Column | str, zone: str) -> Column:
    """The instant at which clocks in UTC show what those in ``zone`` show at
    ``ts``; the UTC features of it are the local ones of ``ts``."""
    return F.from_utc_timestamp(_col(ts), zone)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_day_of_week(ts: Column | str) -> Column:
    """Day of week in UTC, 1 = Sunday to 7 = Saturday (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY)
    return (F.pmod(days + 4, F.lit(7)) + 1).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def latency_seconds(ingested: Column | str, published: Column | str) -> Column:
    """Whole seconds of ingestion minus whole seconds of publication.

    Each side drops its fraction first, so 0.9 s to 1.1 s counts as 1. The
    result may be negative and is NULL when either side is NULL.
    """
    return F.unix_seconds(_col(ingested)) - F.unix_seconds(_col(published))
