"""Typed web-log events from raw lines, topic messages and Avro records.

One event has nine fields: uuid, event_ts, url, user_id, country, ua_browser,
ua_os, response_code and ttfb.  The same validity rule applies to every
source: a time that is an ISO-8601 instant on a real date, a base-10 32-bit
status and a finite decimal ttfb.  Raw lines are split at every comma without
quoting; fields after the ninth are ignored.  Invalid input is never dropped
silently: ``classify_*`` gives each row the first reason it fails, so jobs can
count or quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions import base10_int, finite_decimal, iso_instant
from logmill.operators.materialize import stop_pushdown

EVENT_COLUMNS = ("uuid", "event_ts", "url", "user_id", "country",
                 "ua_browser", "ua_os", "response_code", "ttfb")
TEXT_COLUMNS = ("uuid", "url", "user_id", "country", "ua_browser", "ua_os")

# Reasons a raw log line is set aside, in the order they are tested.
LINE_REASONS = ("empty", "short", "bad_time", "bad_number")
# Reasons an Avro log record is set aside, in the order they are tested.
RECORD_REASONS = ("bad_time", "bad_code", "bad_ttfb")


def _typed(raw: dict[str, Column]) -> dict[str, Column]:
    return {
        "uuid": raw["uuid"].alias("uuid"),
        "event_ts": iso_instant(raw["event_ts"]).alias("event_ts"),
        "url": raw["url"].alias("url"),
        "user_id": raw["user_id"].alias("user_id"),
        "country": raw["country"].alias("country"),
        "ua_browser": raw["ua_browser"].alias("ua_browser"),
        "ua_os": raw["ua_os"].alias("ua_os"),
        "response_code": base10_int(raw["response_code"]).alias("response_code"),
        "ttfb": finite_decimal(raw["ttfb"]).alias("ttfb"),
    }


# Fields every validity check reads.
_CHECKED = ("event_ts", "response_code", "ttfb")


def _needed(columns: tuple[str, ...]) -> list[str]:
    return [c for c in EVENT_COLUMNS if c in set(columns) | set(_CHECKED)]


def parse_delimited(df: DataFrame, value: str = "value", sep: str = ",",
                    keep: tuple[str, ...] = (), columns: tuple[str, ...] = EVENT_COLUMNS
                    ) -> DataFrame:
    """Split ``value`` at every ``sep`` into typed event fields.

    Returns ``keep`` columns unchanged, the requested event ``columns``,
    ``n_fields`` and ``reason`` (``'ok'`` or the first of LINE_REASONS).
    Fields a job does not request are parsed only when a check needs them.
    """
    parts = F.split(F.col(value), sep, -1)
    split = df.select(*[F.col(k) for k in keep], F.col(value).alias("_line"),
                      parts.alias("_parts"))
    raw = {name: F.get(F.col("_parts"), i) for i, name in enumerate(EVENT_COLUMNS)}
    typed_fields = _typed(raw)
    typed = split.select(*[F.col(k) for k in keep], "_line",
                         F.size("_parts").alias("n_fields"),
                         *[typed_fields[c] for c in _needed(columns)])
    reason = (F.when(F.col("_line") == "", "empty")
              .when(F.col("n_fields") < 9, "short")
              .when(F.col("event_ts").isNull(), "bad_time")
              .when(F.col("response_code").isNull() | F.col("ttfb").isNull(), "bad_number")
              .otherwise("ok"))
    return stop_pushdown(typed.withColumn("reason", reason)
                         .select(*keep, *columns, "n_fields", "reason"))


def apply_on_error(classified: DataFrame, on_error: str, columns: list[str],
                   what: str = "line") -> DataFrame:
    """Handle invalid rows: ``drop`` them, ``keep`` them with their ``reason``,
    or ``fail`` the job at the first one (checked row by row, no extra pass)."""
    ok = F.col("reason") == "ok"
    if on_error == "drop":
        return classified.where(ok).select(*columns)
    if on_error == "keep":
        return classified.select(*columns, "reason")
    if on_error == "fail":
        check = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.col("reason"))))
        return classified.where(check).select(*columns)
    raise ValueError(f"on_error must be drop, keep or fail, not {on_error!r}")


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "value"),
                   columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Every raw comma-separated log line with its typed fields and reason."""
    return parse_delimited(lines, "value", ",", keep=keep, columns=columns)


def events_from_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"),
                      columns: tuple[str, ...] = EVENT_COLUMNS, on_error: str = "drop"
                      ) -> DataFrame:
    """Valid raw log lines as typed events (repeats included); see ``apply_on_error``."""
    parsed = parse_delimited(lines, "value", ",", keep=keep, columns=columns)
    return apply_on_error(parsed, on_error, [*keep, *columns])


def decode_value(col: str = "value") -> Column:
    """A topic message's binary value as text; empty, and so malformed, if it isn't UTF-8."""
    text = F.try_validate_utf8(F.col(col).cast("string"))
    return F.when(F.col(col).isNotNull(), F.coalesce(text, F.lit("")))


def classify_space_messages(messages: DataFrame, topic: str | None = "weblogs-text",
                            keep: tuple[str, ...] = ("topic", "partition", "offset", "msg_ts"),
                            columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Space-separated log messages: spaces become commas, then the line rules apply."""
    src = messages if topic is None else messages.where(F.col("topic") == topic)
    text = src.withColumn("msg_ts", F.col("timestamp").cast("timestamp")) \
              .withColumn("_text", F.translate(decode_value("value"), " ", ","))
    return parse_delimited(text, "_text", ",", keep=keep, columns=columns)


def events_from_space_messages(messages: DataFrame, topic: str | None = "weblogs-text",
                               keep: tuple[str, ...] = ("topic", "partition", "offset", "msg_ts"),
                               columns: tuple[str, ...] = EVENT_COLUMNS, on_error: str = "drop"
                               ) -> DataFrame:
    """Valid space-separated messages as typed events with their topic coordinates."""
    parsed = classify_space_messages(messages, topic, keep, columns)
    return apply_on_error(parsed, on_error, [*keep, *columns], "message")


# Avro export field names for the nine event fields.
RECORD_FIELDS = {"uuid": "uuid", "event_ts": "timestamp", "url": "url", "user_id": "userid",
                 "country": "country", "ua_browser": "browser", "ua_os": "os",
                 "response_code": "code", "ttfb": "ttfb"}


def classify_records(records: DataFrame, keep: tuple[str, ...] = (),
                     columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Avro log records (nine strings) typed, with ``reason``: ok or RECORD_REASONS."""
    raw = {name: F.col(src) for name, src in RECORD_FIELDS.items()}
    typed_fields = _typed(raw)
    typed = records.select(*[F.col(k) for k in keep],
                           *[typed_fields[c] for c in _needed(columns)])
    reason = (F.when(F.col("event_ts").isNull(), "bad_time")
              .when(F.col("response_code").isNull(), "bad_code")
              .when(F.col("ttfb").isNull(), "bad_ttfb")
              .otherwise("ok"))
    return stop_pushdown(typed.withColumn("reason", reason).select(*keep, *columns, "reason"))


def events_from_records(records: DataFrame, keep: tuple[str, ...] = (),
                        columns: tuple[str, ...] = EVENT_COLUMNS, on_error: str = "drop"
                        ) -> DataFrame:
    """Valid Avro log records as typed events (repeats included)."""
    return apply_on_error(classify_records(records, keep, columns), on_error,
                          [*keep, *columns], "record")


def union_events(columns: tuple[str, ...] = EVENT_COLUMNS, **sources: DataFrame) -> DataFrame:
    """Concatenate typed events from several sources, tagging each with ``source``.

    Duplicates within and across sources are kept (UNION ALL).
    """
    frames = [df.select(F.lit(name).alias("source"), *columns)
              for name, df in sources.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
