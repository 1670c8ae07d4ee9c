-- uses: fact
SELECT (SELECT count(DISTINCT transaction_id) FROM raw_transactions
        WHERE try_strptime(trim(updated_at), '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2026-06-01 12:00:00') AS raw_recent_tx,
       (SELECT count(*) FROM fact WHERE updated_at >= TIMESTAMP '2026-06-01 12:00:00') AS mart_recent_tx
