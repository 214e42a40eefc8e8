"""Column expressions shared by the jobs: strict time and number parsing,
time-key spellings, CSV field splitting and message rendering.

Every function takes and returns a ``Column`` built from native Spark SQL
functions, so it stays inside whole-stage code generation.
"""

from logmill.functions.numbers import base10_int, base10_long, finite_decimal
from logmill.functions.times import (
    TIME_KEY_FORMATS,
    access_log_time,
    iso_instant,
    iso_instant_z,
    json_event_time,
    plain_datetime,
    time_key,
)

__all__ = [
    "base10_int",
    "base10_long",
    "finite_decimal",
    "TIME_KEY_FORMATS",
    "access_log_time",
    "iso_instant",
    "iso_instant_z",
    "json_event_time",
    "plain_datetime",
    "time_key",
]
