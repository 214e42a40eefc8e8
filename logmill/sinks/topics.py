"""Publishing rows to a topic: Kafka when a broker is given, else a Parquet
topic store with the columns that a Kafka reader delivers.

A topic store is a folder with one subfolder per write.  A write is finished
under another name and then moved into place whole, so readers see all of its
messages or none.  The subfolder's name tells which write it was and where the
next one's offsets begin.  One writer publishes to a store at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
UNFINISHED = "_unfinished"


def _folder(spark: SparkSession, location: str):
    """The Hadoop path of ``location`` and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def ensure_folder(spark: SparkSession, location: str) -> str:
    """Create the folder ``location`` unless it is there: streams need one to watch."""
    path, system = _folder(spark, location)
    system.mkdirs(path)
    return location


def _published(spark: SparkSession, location: str) -> dict[str, int]:
    """Each finished write of a topic store, with the offset that the next one begins at."""
    path, system = _folder(spark, f"{location}/next=*")
    names = [f.getPath().getName() for f in system.globStatus(path) or []]
    return {name.split("-", 1)[1]: int(name.removeprefix("next=").split("-", 1)[0]) for name in names}


def is_topic_store(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` holds a topic store, or nothing yet; else it is a table of messages."""
    path, system = _folder(spark, location)
    return not system.exists(path) or bool(_published(spark, location)) or not system.listStatus(path)


def is_published(spark: SparkSession, location: str, write_id: str) -> bool:
    """Whether a topic store holds the messages of the write with this id."""
    return write_id in _published(spark, location.rstrip("/"))


def write_topic(messages: DataFrame, location: str, topic: str | None = None, fmt: str = "parquet",
                write_id: str | None = None) -> str:
    """Publish ``value`` rows to a topic; every row is one message.

    ``key``, ``timestamp`` (default: now) and ``topic`` are taken from the rows where
    they have such columns.  In a Parquet store each writing task is a partition of
    the topic, and offsets go on from write to write.  A write with the
    ``write_id`` of an earlier one publishes nothing: its messages are there already,
    with the offsets they got then.
    """
    spark, has = messages.sparkSession, messages.columns
    key = F.col("key").cast("binary") if "key" in has else F.lit(None).cast("binary")
    name = F.coalesce(F.col("topic"), F.lit(topic)) if "topic" in has else F.lit(topic).cast("string")
    value = F.col("value").cast("binary").alias("value")
    if fmt == "kafka":
        (messages.select(name.alias("topic"), key.alias("key"), value).write.format("kafka")
         .option("kafka.bootstrap.servers", location).option("kafka.acks", "all").save())
        return location
    location, write_id = location.rstrip("/"), write_id or uuid.uuid4().hex
    done = _published(spark, location)
    if write_id in done:
        return location
    start, unfinished = max(done.values(), default=0), f"{location}/{UNFINISHED}/{uuid.uuid4().hex}"
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    messages.select(name.alias("topic"), F.spark_partition_id().alias("partition"), (place + start).alias("offset"),
                    (F.col("timestamp") if "timestamp" in has else F.current_timestamp()).alias("timestamp"),
                    key.alias("key"), value).write.parquet(unfinished)
    last = spark.read.schema(TOPIC_SCHEMA).parquet(unfinished).agg(F.max("offset")).first()[0]
    source, system = _folder(spark, unfinished)
    target, _ = _folder(spark, f"{location}/next={start if last is None else last + 1:019d}-{write_id}")
    if not system.rename(source, target):
        raise RuntimeError(f"could not publish {unfinished} as {target}")
    return location


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """All messages of a Parquet topic store."""
    return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(ensure_folder(spark, location))
