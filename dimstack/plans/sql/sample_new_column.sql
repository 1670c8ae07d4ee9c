-- Newest non-NULL terminal ids with lineage.
SELECT transaction_id, terminal_id, ingestion_ts, source_file FROM raw_transactions
WHERE terminal_id IS NOT NULL
ORDER BY ingestion_ts DESC, transaction_id, source_file, terminal_id
LIMIT 100
