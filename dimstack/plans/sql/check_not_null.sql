-- uses: fact
SELECT column_name, transaction_id FROM (
    SELECT transaction_id, unnest([
        CASE WHEN transaction_id IS NULL THEN 'transaction_id' END, CASE WHEN transaction_ts IS NULL THEN 'transaction_ts' END,
        CASE WHEN updated_at IS NULL THEN 'updated_at' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN branch_id IS NULL THEN 'branch_id' END, CASE WHEN currency IS NULL THEN 'currency' END,
        CASE WHEN ingestion_ts IS NULL THEN 'ingestion_ts' END, CASE WHEN source_file IS NULL THEN 'source_file' END]) AS column_name
    FROM stg)
WHERE column_name IS NOT NULL
