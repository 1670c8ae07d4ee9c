-- One row per version, then neighbours compared.
WITH versions AS (
    SELECT transaction_id, try_strptime(trim(updated_at), '%Y-%m-%d %H:%M:%S') AS corrected_at, amount, transaction_status
    FROM raw_transactions WHERE corrected_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, corrected_at
        ORDER BY ingestion_ts DESC NULLS LAST, amount DESC NULLS LAST, transaction_status DESC NULLS LAST) = 1
),
chained AS (
    SELECT transaction_id, corrected_at, lag(corrected_at) OVER w AS previous_at, lag(transaction_status) OVER w AS old_status,
           transaction_status AS new_status, lag(amount) OVER w AS old_amount, amount AS new_amount
    FROM versions WINDOW w AS (PARTITION BY transaction_id ORDER BY corrected_at)
)
SELECT * FROM chained
WHERE previous_at IS NOT NULL AND (old_status IS DISTINCT FROM new_status OR old_amount IS DISTINCT FROM new_amount)
