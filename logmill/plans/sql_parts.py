"""DuckDB SQL fragments for the SQL checks of the jobs.

The jobs' results are checked against plain SQL run by DuckDB over the same
tables.  These fragments restate the parsing rules in DuckDB's dialect, written
independently of the Spark expressions, so a check compares two formulations.
"""

from __future__ import annotations

ISO_INSTANT_RE = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                  r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})")
INT_RE = r"[+-]?[0-9]+"
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def iso_instant(x: str, pattern: str = ISO_INSTANT_RE) -> str:
    """UTC TIMESTAMP named by ISO-8601 text ``x`` (fraction truncated to micros), else NULL."""
    return f"""(CASE WHEN regexp_full_match({x}, '{pattern}') THEN
      try_strptime(substr({x}, 1, 19), '%Y-%m-%dT%H:%M:%S')
      + to_microseconds(CAST(rpad(substr(regexp_extract({x}, '\\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT))
      - CASE WHEN right({x}, 1) = 'Z' THEN to_minutes(0)
             ELSE to_minutes(CAST((CASE WHEN substr({x}, -6, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr({x}, -5, 2) AS INT) * 60 + CAST(substr({x}, -2, 2) AS INT)) AS BIGINT))
        END
    END)"""


def base10_int(x: str, typ: str = "INTEGER") -> str:
    """``x`` as a base-10 integer of type ``typ``, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{INT_RE}') THEN TRY_CAST({x} AS {typ}) END)"


def finite_decimal(x: str) -> str:
    """``x`` as a finite decimal number (DOUBLE), else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{DECIMAL_RE}') THEN TRY_CAST({x} AS DOUBLE) END)"


def typed_fields(f: str) -> str:
    """The nine typed event columns from a 1-based list of text fields ``f``."""
    return f"""{f}[1] AS uuid, {iso_instant(f + '[2]')} AS event_ts, {f}[3] AS url,
      {f}[4] AS user_id, {f}[5] AS country, {f}[6] AS ua_browser, {f}[7] AS ua_os,
      {base10_int(f + '[8]')} AS response_code, {finite_decimal(f + '[9]')} AS ttfb"""


def classified_lines(source: str, keep: str, value: str = "value", sep: str = ",") -> str:
    """SELECT of every row of ``source`` with typed fields and a ``reason``."""
    return f"""(SELECT *, CASE WHEN _line = '' THEN 'empty' WHEN n_fields < 9 THEN 'short'
        WHEN event_ts IS NULL THEN 'bad_time'
        WHEN response_code IS NULL OR ttfb IS NULL THEN 'bad_number' ELSE 'ok' END AS reason
      FROM (SELECT {keep}{',' if keep else ''} {value} AS _line, len(_f) AS n_fields, {typed_fields('_f')}
            FROM (SELECT *, string_split({value}, '{sep}') AS _f FROM {source})))"""


def valid_lines(source: str = "log_lines", keep: str = "file_name, line_no") -> str:
    """Valid raw log lines as typed events."""
    return f"(SELECT * FROM {classified_lines(source, keep)} WHERE reason = 'ok')"


def hour_key(ts: str, fmt: str = "%Y-%m-%d:%H") -> str:
    """The UTC hour of ``ts`` as text in the strftime format ``fmt``."""
    return f"strftime(date_trunc('hour', {ts}), '{fmt}')"


# JSON log messages of the weblogs-json topic: text ``v`` and its JSON type.
JSON_MESSAGES = """(SELECT topic, "partition", "offset", v,
    CASE WHEN json_valid(v) THEN json_type(v) END AS jt
  FROM (SELECT topic, "partition", "offset", decode(value) AS v FROM log_messages
        WHERE topic = 'weblogs-json'))"""
JSON_OBJECTS = f"(SELECT * FROM {JSON_MESSAGES} WHERE jt = 'OBJECT')"


def json_string(key: str) -> str:
    """A JSON message field that is a JSON string, else NULL (``v`` is the text)."""
    return (f"(CASE WHEN json_type(v, '$.{key}') = 'VARCHAR' "
            f"THEN json_extract_string(v, '$.{key}') END)")


_PLAIN_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_FRACTION_Z = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,9}Z"


def json_time(t: str) -> str:
    """Payload time: plain date-time text or ISO-8601 with fraction and Z, else NULL."""
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '{_PLAIN_TIME}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END, "
            f"{iso_instant(t, _ISO_FRACTION_Z)})")


JSON_TIMES = f"""(SELECT {json_time(json_string('eventTimestamp'))} AS event_ts,
    {json_string('uaOs')} AS ua_os FROM {JSON_OBJECTS})"""
