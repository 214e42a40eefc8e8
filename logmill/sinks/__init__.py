"""Writers: text results, wide-column cells, catalog-mapped tables, shared
counters and keyed (upsert) tables.  Every writer is idempotent for a rerun of
the same batch, so a retried task or job cannot add twice."""
