-- Age of the latest load of each raw table.
WITH m AS (
    SELECT 'raw_transactions' AS table_name, max(ingestion_ts) AS max_loaded_at FROM raw_transactions
    UNION ALL SELECT 'raw_customers', max(ingestion_ts) FROM raw_customers
    UNION ALL SELECT 'raw_branches', max(ingestion_ts) FROM raw_branches
)
SELECT table_name, max_loaded_at,
       epoch_us(TIMESTAMP '2026-06-03 12:00:00' - max_loaded_at) / 3.6e9 AS age_hours,
       CASE WHEN epoch_us(TIMESTAMP '2026-06-03 12:00:00' - max_loaded_at) / 3.6e9 > 48 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-06-03 12:00:00' - max_loaded_at) / 3.6e9 > 26 THEN 'warn'
            ELSE 'pass' END AS status
FROM m
