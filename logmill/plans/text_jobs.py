"""Batch jobs over free-text lines (``text_lines``): word counts, rankings,
sorted output, token positions and line counts."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.operators import callbacks, ranking, words
from logmill.session import run_dir, use_utc
from logmill.sinks.text import tsv_line, write_lines
from logmill.sources.tables import read_table


def _text(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "text_lines")


def word_count_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whitespace word counts over all text, written as ``word<TAB>count`` text."""
    out = out or f"{run_dir(spark, 'word_count')}/text"
    counts = words.word_counts(_text(spark, folder), "whitespace")
    write_lines(counts, tsv_line("word", "count"), out)
    parts = F.split("value", "\t", 2)
    return spark.read.text(out).select(F.get(parts, 0).alias("word"),
                                       F.get(parts, 1).cast("bigint").alias("count"))


def word_count_single_space(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens between single spaces (empty tokens count, tabs stay inside)."""
    return words.word_counts(_text(spark, folder), "single_space")


def word_count_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased words split at runs of non-word characters."""
    return words.word_counts(_text(spark, folder), "normalized")


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent whitespace words, listed in ascending order of count."""
    top = ranking.top_k(words.word_counts(_text(spark, folder), "whitespace"), k, "count", "word")
    return top.orderBy(F.col("rank").desc())


def sorted_word_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Word counts written as part files sorted by word (code-point order),
    with each word's 1-based position in that order.

    The counts are range-partitioned by word and sorted within partitions, so
    part files in name order concatenate to one sorted sequence.  Positions
    come from the written files: a word's position is the number of rows in
    earlier part files plus its row index within its own file.  The per-file
    row counts are one row per file, so nothing gathers the words in one task.
    """
    out = out or f"{run_dir(spark, 'sorted_word_counts')}/parts"
    counts = words.word_counts(_text(spark, folder), "whitespace")
    counts.repartitionByRange("word").sortWithinPartitions("word") \
        .write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out).select(
        "word", "count", F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    # Part files in write order: by task number, then by chunk when a task
    # wrote several files (numbers compared as numbers, not as text).
    part = F.regexp_extract("_file", r"^part-([0-9]+)", 1).cast("bigint")
    chunk = F.regexp_extract("_file", r"-c([0-9]+)[^/]*$", 1).cast("bigint")
    files = stored.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_part", part).withColumn("_chunk", chunk)
    before = Window.orderBy("_part", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part file: the window sorts only the file list.
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return stored.join(F.broadcast(offsets), "_file") \
        .select((F.col("_off") + F.col("_row") + 1).cast("bigint").alias("pos"), "word", "count")


def flat_map_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """A user function emitting one row per whitespace word, with its position."""
    import re

    space = re.compile(r"[ \t\n\x0b\x0c\r]+")

    def tokens(row: dict):
        pos = 0
        for tok in space.split(row["value"] or ""):
            if tok:
                pos += 1
                yield {"file_name": row["file_name"], "line_no": row["line_no"],
                       "pos": pos, "token": tok}

    return callbacks.flat_map_records(
        _text(spark, folder).select("file_name", "line_no", "value"), tokens,
        "file_name string, line_no bigint, pos int, token string")


def pipe_map_reduce_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count by external mapper and reducer programs over stdin/stdout; the
    summing reducer also runs as the combiner on each mapper partition.

    The programs' text travels in the command, so executors need no copy of them.
    """
    programs = resources.files("logmill.operators.programs")
    mapper, reducer = ([spark.sparkContext.pythonExec, "-c", programs.joinpath(name).read_text()]
                       for name in ("word_mapper.py", "sum_reducer.py"))
    pairs = callbacks.pipe_map_reduce(_text(spark, folder), mapper, reducer, combiner=reducer)
    return pairs.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("count"))


def line_counts_per_text_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and empty lines per text file."""
    return words.line_counts(_text(spark, folder))


# ---- SQL checks (DuckDB) over the same tables --------------------------

_WS = r"[ \t\n\v\f\r]+"

WHITESPACE_WORD_COUNTS_SQL = f"""SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(value, '{_WS}')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word"""

SINGLE_SPACE_TOKEN_COUNTS_SQL = """SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY word"""

NORMALIZED_WORD_COUNTS_SQL = """SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word"""

TOP_TEN_WORDS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS rank,
  word, count FROM ({WHITESPACE_WORD_COUNTS_SQL}) ORDER BY rank LIMIT 10"""

SORTED_WORD_POSITIONS_SQL = f"""SELECT row_number() OVER (ORDER BY word) AS pos, word, count
FROM ({WHITESPACE_WORD_COUNTS_SQL})"""

WORD_POSITIONS_SQL = f"""SELECT file_name, line_no, CAST(unnest(generate_series(1, len(_t))) AS INTEGER) AS pos,
  unnest(_t) AS token
FROM (SELECT file_name, line_no,
        list_filter(regexp_split_to_array(value, '{_WS}'), lambda x: x <> '') AS _t FROM text_lines)"""

LINE_COUNTS_PER_FILE_SQL = """SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE value = '') AS empty_lines FROM text_lines GROUP BY file_name"""
