-- uses: fact
SELECT transaction_id, transaction_ts, CAST(date_diff('day', DATE '2026-06-03', CAST(transaction_ts AS DATE)) AS INTEGER) AS days_in_future
FROM fact WHERE CAST(transaction_ts AS DATE) > DATE '2026-06-03' AND NOT coalesce(is_quarantined, false)
