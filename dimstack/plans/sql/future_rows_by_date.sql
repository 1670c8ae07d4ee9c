-- uses: fact
SELECT CAST(transaction_ts AS DATE) AS tx_date, count(*) AS future_rows, count(*) FILTER (WHERE is_quarantined) AS quarantined_rows
FROM fact WHERE transaction_ts > TIMESTAMP '2026-06-03 12:00:00'
GROUP BY 1
