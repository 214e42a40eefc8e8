"""Strict parsing of event-time text and the hour/day key spellings.

Parsing uses ``try_to_timestamp`` with explicit patterns: a malformed or
impossible time (``2024-02-30``, ``25:61``) gives null instead of failing the
job, and fraction digits beyond microseconds are truncated, never rounded.
Keys are formatted from the parsed instant in the session time zone, which the
jobs pin to UTC (``logmill.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T', time, optional 1-9 fraction digits, then 'Z'
# or a +HH:MM / -HH:MM offset.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# The same with a literal final Z only (sensor readings).
ISO_INSTANT_Z = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]'Z'"
# ISO-8601 with a mandatory 1-9 digit fraction and Z (JSON payload times).
ISO_FRACTION_Z = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSS'Z'"
# Plain date-time text read as UTC.
PLAIN_DATETIME = "yyyy-MM-dd HH:mm:ss"
# Web-server access time such as 05/Mar/2024:13:07:55 +0000.
ACCESS_TIME = "dd/MMM/yyyy:HH:mm:ss Z"

# Hour and day key spellings used by the jobs, by name (Spark patterns).
TIME_KEY_FORMATS = {
    "hour_colon": "yyyy-MM-dd:HH",
    "hour_short": "yy-MM-dd HH",
    "hour_t": "yyyy-MM-dd'T'HH",
    "hour_space": "yyyy-MM-dd HH",
    "hour_compact": "yyyyMMdd_HH",
    "day_short": "yy-MM-dd",
}


def _parse(c: Column | str, pattern: str) -> Column:
    return F.try_to_timestamp(F.col(c) if isinstance(c, str) else c, F.lit(pattern))


def _iso_letters(col: Column) -> Column:
    # Pattern parsing ignores letter case; the separator and zone letters are
    # upper-case 'T' and 'Z' only.  Two character checks, no regex.
    return (F.substring(col, 11, 1) == "T") & ~col.endswith("z")


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 instant with 0-9 fraction digits and Z or +/-HH:MM, as UTC."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(_iso_letters(col), _parse(col, ISO_INSTANT))


def iso_instant_z(c: Column | str) -> Column:
    """ISO-8601 instant with 0-9 fraction digits and a final Z only."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(_iso_letters(col), _parse(col, ISO_INSTANT_Z))


def plain_datetime(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with a four-digit year, read as UTC."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                  _parse(col, PLAIN_DATETIME))


def json_event_time(c: Column | str) -> Column:
    """Payload time of a JSON log message: plain date-time or ISO with fraction and Z."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(plain_datetime(col), F.when(_iso_letters(col), _parse(col, ISO_FRACTION_Z)))


def access_log_time(c: Column | str) -> Column:
    """Access-log time ``dd/MMM/yyyy:HH:mm:ss +HHMM`` converted to UTC."""
    return _parse(c, ACCESS_TIME)


def time_key(ts: Column | str, name_or_pattern: str = "hour_colon") -> Column:
    """Format an instant as one of ``TIME_KEY_FORMATS`` (or a raw pattern)."""
    pattern = TIME_KEY_FORMATS.get(name_or_pattern, name_or_pattern)
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, pattern)
