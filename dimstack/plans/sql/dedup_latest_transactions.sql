-- Latest version of each transaction by parsed change time, then load time.
SELECT transaction_id, customer_id, branch_id, transaction_date, amount, payment_method, transaction_status, channel,
       updated_at, merchant_category, device_type, currency, fraud_flag, promo_code, terminal_id, ingestion_ts, source_file
FROM raw_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY try_strptime(trim(updated_at), '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, ingestion_ts DESC NULLS LAST,
             customer_id DESC NULLS LAST, branch_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
             CAST(amount AS VARCHAR) DESC NULLS LAST, payment_method DESC NULLS LAST, transaction_status DESC NULLS LAST,
             channel DESC NULLS LAST, updated_at DESC NULLS LAST, merchant_category DESC NULLS LAST,
             device_type DESC NULLS LAST, currency DESC NULLS LAST, fraud_flag DESC NULLS LAST,
             promo_code DESC NULLS LAST, source_file DESC NULLS LAST) = 1
