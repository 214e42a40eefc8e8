"""File sources: text lines with file names and line numbers, quoted CSV,
Avro exports and headerless CSV with a custom time format.

Text files are read with Spark's splittable text reader.  Line numbers are
recovered without reading any file whole: each split's rows arrive in file
order, so a line's number is the number of lines in the file's earlier splits
plus its position within its own split.  The per-split table (one row per
split) is tiny next to the data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def split_positions(lines: DataFrame) -> DataFrame:
    """Text-reader rows with their split (``file_path``, ``block_start``) and a
    row id that rises in file order within each split."""
    return lines.select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_block_start").alias("block_start"),
                        F.monotonically_increasing_id().alias("_row"), "value")


def number_lines(raw: DataFrame, root: str, max_broadcast_splits: int = 1_000_000
                 ) -> DataFrame:
    """``file_name`` (relative to ``root``), ``line_no`` and ``value`` for rows
    from ``split_positions``.

    A line's number is the count of lines in its file's earlier splits plus
    its position in its own split.  The split table has one row per split.
    """
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("block_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .persist()
    # One row per file split (data size / split size): broadcast it when the
    # count proves it small, else fall back to a shuffle join.
    if splits.count() <= max_broadcast_splits:
        splits = F.broadcast(splits)
    # Paths without scheme and authority, so file:/x and file:///x compare alike;
    # the reader's file paths are URIs, so percent escapes are decoded ('+' kept).
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root.rstrip("/"))
    uri_path = F.regexp_replace(F.col("file_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    rel = F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))
    return (raw.join(splits, ["file_path", "block_start"])
            .select(F.substring(rel, len(root_path) + 2, 1 << 30).alias("file_name"),
                    (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
                    "value"))


def read_text_lines(spark: SparkSession, root: str, glob: str = "**",
                    max_broadcast_splits: int = 1_000_000, line_sep: str = "\n") -> DataFrame:
    """Lines of the files under ``root`` matching ``glob`` (Hadoop glob syntax).

    Returns ``file_name`` (path relative to ``root``), ``line_no`` (1-based)
    and ``value`` (the line without its separator ``line_sep``).  A final line
    without a separator counts; a trailing separator adds nothing.
    """
    root = root.rstrip("/")
    pattern = f"{root}/{glob}" if glob != "**" else root
    reader = spark.read.format("text").option("lineSep", line_sep)
    if glob == "**":
        reader = reader.option("recursiveFileLookup", "true")
    return number_lines(split_positions(reader.load(pattern)), root, max_broadcast_splits)


def glob_regex(glob: str) -> str:
    """Regular expression matching a whole path against a glob.

    ``*`` matches any run of characters except ``/``, ``?`` one such
    character, ``[...]`` a character class, ``{a,b}`` either alternative.
    """
    out, i = ["^"], 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(r"\[")
            else:
                body = glob[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c == "{":
            j = glob.find("}", i + 1)
            if j < 0:
                out.append(r"\{")
            else:
                alts = [glob_regex(a)[1:-1] for a in glob[i + 1:j].split(",")]
                out.append("(?:" + "|".join(alts) + ")")
                i = j
        else:
            out.append("\\" + c if c in ".^$+()|\\" else c)
        i += 1
    out.append("$")
    return "".join(out)


def filter_glob(lines: DataFrame, glob: str, col: str = "file_name") -> DataFrame:
    """Keep rows whose ``col`` path matches ``glob`` as a whole.

    The text before the first wildcard is a filter of its own, by which a
    Parquet scan skips the row groups of other folders.
    """
    fixed = re.split(r"[*?\[{]", glob, maxsplit=1)[0]
    return lines.where(F.col(col).startswith(fixed) & F.col(col).rlike(glob_regex(glob)))


def write_text_lines(df: DataFrame, path: str, col: str = "value", mode: str = "overwrite") -> str:
    """Write one text line per row from string column ``col``."""
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)
    return path


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType | str,
                    header: bool = True) -> DataFrame:
    """CSV whose quoted fields may hold commas; doubled quotes stand for one."""
    return (spark.read.schema(schema).option("header", header)
            .option("quote", '"').option("escape", '"').option("multiLine", False)
            .csv(path))


def read_avro(spark: SparkSession, path: str, schema_json: str | None = None) -> DataFrame:
    """Read an Avro export; the schema comes from the files unless given."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema_json:
        reader = reader.option("avroSchema", schema_json)
    return reader.load(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a DataFrame as Avro files."""
    df.write.format(AVRO_FORMAT).mode(mode).save(path)
    return path


def bulk_load_csv(spark: SparkSession, path: str, schema: StructType | str,
                  timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Headerless CSV into named, typed columns with a custom time format."""
    return (spark.read.schema(schema).option("header", False)
            .option("timestampFormat", timestamp_format).option("mode", "PERMISSIVE")
            .csv(path))
