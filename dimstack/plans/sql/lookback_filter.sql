-- uses: fact
, tgt_parsed AS (
    SELECT transaction_id, try_strptime(trim(updated_at), '%Y-%m-%d %H:%M:%S') AS upd_p, ingestion_ts, customer_id, branch_id,
           transaction_date, amount, payment_method, transaction_status, channel, updated_at, merchant_category, device_type,
           currency, fraud_flag, promo_code, source_file
    FROM raw_transactions WHERE ingestion_ts < TIMESTAMP '2026-05-20 00:00:00'
), w AS (
    SELECT max(upd_p) AS wm FROM (
        SELECT * FROM tgt_parsed
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY upd_p DESC NULLS LAST, ingestion_ts DESC NULLS LAST) = 1)
)
SELECT transaction_id, updated_at, w.wm AS watermark FROM stg, w WHERE updated_at >= w.wm - INTERVAL 3 DAY
