"""Structured Streaming jobs: file and topic sources, exactly-once sinks,
keyed merges by ``foreachBatch`` and event-time windows with watermarks.

Every stream keeps a checkpoint; sinks are either Spark's file sink (whose
commit log makes output exactly once) or ``foreachBatch`` writers that put
batch N into a folder named by N with ``overwrite``, so a replayed batch
replaces itself.
"""
