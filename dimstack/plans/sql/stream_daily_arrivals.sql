-- One-day windows of raw rows by load time.
SELECT CAST(date_trunc('day', ingestion_ts) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('day', ingestion_ts) + INTERVAL 1 DAY AS TIMESTAMP) AS window_end,
       count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount_rows
FROM raw_transactions GROUP BY 1, 2
