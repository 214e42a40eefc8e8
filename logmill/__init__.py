"""logmill: web-log and event-stream analytics on Spark.

Raw log lines, topic messages, Avro exports and other text inputs become typed
tables; batch jobs count, rank and key them; Structured Streaming jobs keep the
same results current as data arrives.  Everything is expressed with the
DataFrame and SQL APIs so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["session", "functions", "sources", "sinks", "operators", "plans", "streaming"]
