-- Staged transactions: latest version per id, typed, as-of rate, six rules.
WITH parsed AS (
    SELECT *,
           try_strptime(trim(updated_at), '%Y-%m-%d %H:%M:%S') AS upd_p,
           try_strptime(trim(transaction_date), '%Y-%m-%d %H:%M:%S') AS ts_p
    FROM raw_transactions
),
latest AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY upd_p DESC NULLS LAST, ingestion_ts DESC NULLS LAST,
             customer_id DESC NULLS LAST, branch_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
             CAST(amount AS VARCHAR) DESC NULLS LAST, payment_method DESC NULLS LAST, transaction_status DESC NULLS LAST,
             channel DESC NULLS LAST, updated_at DESC NULLS LAST, merchant_category DESC NULLS LAST,
             device_type DESC NULLS LAST, currency DESC NULLS LAST, fraud_flag DESC NULLS LAST,
             promo_code DESC NULLS LAST, source_file DESC NULLS LAST) = 1
),
rates AS (SELECT DISTINCT currency, rate_date, rate_to_idr FROM exchange_rates),
typed AS (
    SELECT *, upper(currency) AS cur, CAST(ts_p AS DATE) AS tdate FROM latest
),
rated AS (
    SELECT t.*, r.rate_date AS rd, r.rate_to_idr AS rr
    FROM typed t
    LEFT JOIN rates r
      ON r.currency = t.cur
     AND r.rate_date = (SELECT max(x.rate_date) FROM rates x WHERE x.currency = t.cur AND x.rate_date <= t.tdate)
)
SELECT transaction_id, customer_id, branch_id,
       ts_p AS transaction_ts, tdate AS transaction_date,
       amount AS amount_original, cur AS currency,
       CAST(amount AS DECIMAL(38,4)) * rr AS amount_idr,
       rd AS rate_date, rr AS rate_to_idr,
       payment_method, transaction_status, channel, upd_p AS updated_at,
       merchant_category, device_type,
       CASE upper(fraud_flag) WHEN 'Y' THEN true WHEN 'N' THEN false END AS fraud_flag,
       promo_code, ingestion_ts, source_file,
       amount IS NULL AS is_null_amount,
       amount < 0 AS is_negative_amount,
       tdate > DATE '2026-06-03' AS is_future_dated,
       customer_id = 'C99999' AS is_broken_cust_fk,
       branch_id = 'B999' AS is_broken_branch_fk,
       transaction_status = 'SUCCESS' AND amount < 0 AS is_status_amount_conflict,
       nullif(concat_ws('|',
           CASE WHEN amount IS NULL THEN 'null_amount' END,
           CASE WHEN amount < 0 THEN 'negative_amount' END,
           CASE WHEN tdate > DATE '2026-06-03' THEN 'future_date' END,
           CASE WHEN customer_id = 'C99999' THEN 'broken_fk_customer' END,
           CASE WHEN branch_id = 'B999' THEN 'broken_fk_branch' END,
           CASE WHEN transaction_status = 'SUCCESS' AND amount < 0 THEN 'status_amount_conflict' END), '') AS dq_reason
FROM rated
