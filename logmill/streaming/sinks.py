"""Streaming sinks: file tables, topics and idempotent keyed merges."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logmill.sinks.topics import is_published, write_topic


def run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream with its checkpoint; with ``available_now`` drain the input and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
             max_records_per_file: int | None = None, available_now: bool = True
             ) -> StreamingQuery:
    """Append a stream to files; the sink's commit log makes every row appear once."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", path)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    return run(writer, checkpoint, available_now)


def to_topic(stream: DataFrame, location: str, checkpoint: str, topic: str | None = None,
             fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Publish ``value`` rows to Kafka or to a Parquet topic store, see ``write_topic``.

    A store takes every batch once: one that is replayed after a failure finds
    its messages there, with their offsets.  Kafka may get them again.
    """
    producer = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_id = f"{producer}-{batch_id}"
        if fmt != "kafka" and is_published(batch.sparkSession, location, write_id):
            # The batch still has to run, so that the stream's state moves on.
            batch.write.format("noop").mode("overwrite").save()
        else:
            write_topic(batch, location, topic, fmt, write_id)

    return for_each_batch(stream, publish, checkpoint, available_now=available_now)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` per micro-batch; ``fn`` must be idempotent per id."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(fn)
    return run(writer, checkpoint, available_now)
