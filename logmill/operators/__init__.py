"""DataFrame -> DataFrame operators: ingest and validation, aggregates, word
counts, rankings, keyed-table merges and user callbacks.  The same transforms
serve batch and streaming inputs wherever the operation allows it.
"""
