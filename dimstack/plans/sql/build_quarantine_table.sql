-- uses: fact
SELECT transaction_id, customer_id, branch_id, transaction_date, amount_original AS amount, payment_method,
       transaction_status, channel, updated_at, merchant_category, device_type, currency, fraud_flag, promo_code,
       ingestion_ts, source_file, dq_reason, TIMESTAMP '2026-06-03 12:00:00' AS rejected_at
FROM stg WHERE dq_reason IS NOT NULL
