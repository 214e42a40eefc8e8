"""Streaming sources: folders of arriving Parquet or text files, and topics.

A topic is read from Kafka when a broker is configured (``fmt='kafka'``);
otherwise from a folder of Parquet files with Kafka's columns (topic,
partition, offset, timestamp, key, value), which is how topics are stored and
replayed offline.  Both yield the same columns, so the jobs do not care.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logmill.sinks.topics import TOPIC_SCHEMA, ensure_folder, is_topic_store


def _file_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for streaming a table that may be a single file."""
    clean = path.rstrip("/")
    name = posixpath.basename(clean)
    files = spark.read.parquet(clean).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return posixpath.dirname(clean), name
    return clean, None


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream the Parquet files of a table folder (or a single-file table) as they arrive."""
    schema = spark.read.parquet(path).schema
    folder, name = _file_source(spark, path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def text_file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None, line_sep: str = "\n",
                     recursive: bool = False) -> DataFrame:
    """Lines of text files as they arrive in ``folder`` (files complete on arrival).

    Rows keep the text reader's metadata; ``logmill.sources.files.number_lines``
    over ``split_positions`` of a micro-batch gives file names and line numbers.
    """
    reader = spark.readStream.format("text").option("lineSep", line_sep)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select("value", "_metadata")


def _after_end(spark: SparkSession, messages: DataFrame, location: str, position: str) -> DataFrame:
    """Messages beyond the end that the topics had when ``position`` was first written.

    The end is one offset per topic partition, so it becomes a plain condition
    that Parquet skips older files by.  Partitions unknown then are read in full.
    """
    try:
        ends = spark.read.parquet(position)
    except AnalysisException:
        stored = spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(location)
        stored.groupBy("topic", "partition").agg(F.max("offset").alias("last")).coalesce(1).write.parquet(position)
        ends = spark.read.parquet(position)
    older = F.lit(False)
    for end in ends.collect():
        older |= F.col("topic").eqNullSafe(end.topic) & (F.col("partition") == end.partition) & (F.col("offset") <= end["last"])
    return messages.where(~older)


def topic_stream(spark: SparkSession, location: str, topic: str | None = None,
                 fmt: str = "parquet", starting: str = "earliest",
                 max_files_per_trigger: int | None = None, position: str | None = None) -> DataFrame:
    """Messages of a topic: Kafka (``location`` = bootstrap servers) or a Parquet store.

    ``starting`` is ``earliest`` or ``latest`` and counts when a job starts for the
    first time; later it goes on where its checkpoint says.  To start a stored
    topic at its end, ``position`` names where the job keeps that end.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", location)
                  .option("startingOffsets", starting))
        if topic:
            reader = reader.option("subscribe", topic)
        return reader.load()
    if starting not in ("earliest", "latest") or (starting == "latest") != bool(position):
        raise ValueError("starting is 'earliest', or 'latest' with a position")
    if is_topic_store(spark, location):
        reader = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(ensure_folder(spark, location))
    else:
        stream = table_stream(spark, location, max_files_per_trigger)
    if starting == "latest":
        stream = _after_end(spark, stream, location, position)
    return stream.where(stream.topic == topic) if topic else stream
