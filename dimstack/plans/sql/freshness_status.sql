-- uses: fact
SELECT max(updated_at) AS max_updated_at, max(transaction_ts) AS max_transaction_ts,
       CAST(trunc(epoch_us(TIMESTAMP '2026-06-03 12:00:00' - max(updated_at)) / 3.6e9) AS BIGINT) AS hours_since_updated,
       CAST(trunc(epoch_us(TIMESTAMP '2026-06-03 12:00:00' - max(transaction_ts)) / 3.6e9) AS BIGINT) AS hours_since_transaction,
       CASE WHEN trunc(epoch_us(TIMESTAMP '2026-06-03 12:00:00' - max(updated_at)) / 3.6e9) > 24 THEN 'BREACH'
            WHEN trunc(epoch_us(TIMESTAMP '2026-06-03 12:00:00' - max(updated_at)) / 3.6e9) > 18 THEN 'WARN'
            ELSE 'OK' END AS freshness_status
FROM fact
