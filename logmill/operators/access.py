"""Web-server access lines in ``common``, ``combined`` and ``combinedio`` form.

common:     host ident user [time] "request" status bytes
combined:   common + "referer" "agent"
combinedio: combined + bytes_in bytes_out
Fields are separated by single spaces and a line must match one form in
full.  A field written as ``-`` becomes null (the request text excepted);
fields a form lacks are null.  Times carry a +HHMM offset and become UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions import access_log_time
from logmill.operators.materialize import stop_pushdown

# All forms at once.  The groups after the first seven are those of the longer forms;
# the eighth is the space before the referer.  Other lines match with all groups empty.
_LINE = (r'^(?:(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" ([+-]?[0-9]+) (-|[0-9]+)'
         r'(?:( )"([^"]*)" "([^"]*)"(?: (-|[0-9]+) (-|[0-9]+))?)?|(?s:.*))\z')
# Fields that can't hold a quote come first, split by quotes; then three without a space, and the time.
_SPLIT = '$5"$6"$7"$8"$9"$10"$11"$12"$1 $2 $3 $4'


def _dash_null(c):
    return F.when(c != "-", c)


FIELDS = ("host", "ident", "user_name", "ts", "request", "status", "bytes", "referer", "agent",
          "bytes_in", "bytes_out")
ACCESS_COLUMNS = ("file_name", "line_no", "fmt", *FIELDS)


def _fields() -> dict:
    quoted, spaced = (lambda i: F.get("_quoted", F.lit(i))), (lambda i: F.get("_spaced", F.lit(i)))
    has_agent = F.col("fmt").isin("combined", "combinedio")
    return {
        "host": _dash_null(spaced(0)).alias("host"),
        "ident": _dash_null(spaced(1)).alias("ident"),
        "user_name": _dash_null(spaced(2)).alias("user_name"),
        "ts": access_log_time(spaced(3)).alias("ts"),
        "request": F.when(F.col("fmt").isNotNull(), quoted(0)).alias("request"),
        "status": quoted(1).try_cast("int").alias("status"),
        "bytes": _dash_null(quoted(2)).try_cast("bigint").alias("bytes"),
        "referer": F.when(has_agent, _dash_null(quoted(4))).alias("referer"),
        "agent": F.when(has_agent, _dash_null(quoted(5))).alias("agent"),
        "bytes_in": _dash_null(quoted(6)).try_cast("bigint").alias("bytes_in"),
        "bytes_out": _dash_null(quoted(7)).try_cast("bigint").alias("bytes_out"),
    }


def classify_access_lines(lines: DataFrame, columns: tuple[str, ...] = FIELDS,
                          keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every access line with the ``keep`` columns, ``fmt`` (null when no form
    matches), the requested typed fields and ``reason`` ('ok' or 'unmatched').

    Each line is matched once, for all forms and fields."""
    split = lines.select(*keep, F.split(F.regexp_replace("value", _LINE, _SPLIT), '"', 9).alias("_quoted"))
    written = lambda i: F.get("_quoted", F.lit(i)) != ""
    fmt = F.when(written(6), "combinedio").when(written(3), "combined").when(written(1), "common")
    with_fmt = split.select(*keep, "_quoted", F.split(F.get("_quoted", F.lit(8)), " ", 4).alias("_spaced"), fmt.alias("fmt"))
    fields = _fields()
    needed = [c for c in FIELDS if c in set(columns) | {"ts", "status"}]
    typed = with_fmt.select(*keep, "fmt", *[fields[c] for c in needed])
    ok = F.col("fmt").isNotNull() & F.col("ts").isNotNull() & F.col("status").isNotNull()
    return stop_pushdown(typed.withColumn("reason", F.when(ok, "ok").otherwise("unmatched"))
                         .select(*keep, "fmt", *columns, "reason"))


def access_from_lines(lines: DataFrame, columns: tuple[str, ...] = FIELDS,
                      keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Access lines that match a form in full, typed."""
    return classify_access_lines(lines, columns, keep).where(F.col("reason") == "ok") \
        .select(*keep, "fmt", *columns)


def hits_per_path(access: DataFrame) -> DataFrame:
    """Requests and summed bytes per path (the request's second word)."""
    words = F.split(F.col("request"), " ", -1)
    with_path = access.select(F.when(F.size(words) >= 2, F.get(words, 1)).alias("path"), "bytes")
    return (with_path.where(F.col("path").isNotNull())
            .groupBy("path")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.sum("bytes").cast("bigint").alias("total_bytes")))
