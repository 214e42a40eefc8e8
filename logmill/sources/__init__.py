"""Readers: Parquet tables, text files with line numbers, quoted CSV, Avro,
headerless CSV with a custom time format, and topics (Kafka or Parquet)."""
