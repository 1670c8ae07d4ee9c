-- Shared building blocks: staged transactions, the two-run customer
-- snapshot, the customer and branch dimensions and the fact.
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
typed AS (SELECT *, upper(currency) AS cur, CAST(ts_p AS DATE) AS tdate FROM latest),
stg AS (
    SELECT t.transaction_id, t.customer_id, t.branch_id, t.ts_p AS transaction_ts, t.tdate AS transaction_date,
           t.amount AS amount_original, t.cur AS currency, CAST(t.amount AS DECIMAL(38,4)) * r.rate_to_idr AS amount_idr,
           r.rate_date, r.rate_to_idr, t.payment_method, t.transaction_status, t.channel, t.upd_p AS updated_at,
           t.merchant_category, t.device_type,
           CASE upper(t.fraud_flag) WHEN 'Y' THEN true WHEN 'N' THEN false END AS fraud_flag, t.promo_code,
           t.ingestion_ts, t.source_file,
           nullif(concat_ws('|',
               CASE WHEN t.amount IS NULL THEN 'null_amount' END,
               CASE WHEN t.amount < 0 THEN 'negative_amount' END,
               CASE WHEN t.tdate > DATE '2026-06-03' THEN 'future_date' END,
               CASE WHEN t.customer_id = 'C99999' THEN 'broken_fk_customer' END,
               CASE WHEN t.branch_id = 'B999' THEN 'broken_fk_branch' END,
               CASE WHEN t.transaction_status = 'SUCCESS' AND t.amount < 0 THEN 'status_amount_conflict' END), '') AS dq_reason
    FROM typed t
    LEFT JOIN rates r
      ON r.currency = t.cur
     AND r.rate_date = (SELECT max(x.rate_date) FROM rates x WHERE x.currency = t.cur AND x.rate_date <= t.tdate)
),
cust_typed AS (
    SELECT customer_id, customer_name, city,
           CAST(try_strptime(trim(registration_date), '%Y-%m-%d %H:%M:%S') AS DATE) AS registration_date,
           upper(customer_status) AS customer_status, upper(customer_segment) AS customer_segment,
           email, phone_number, CAST(try_strptime(trim(birth_date), '%Y-%m-%d') AS DATE) AS birth_date,
           occupation, income_band, upper(kyc_status) AS kyc_status, ingestion_ts, source_file
    FROM raw_customers
),
cust_rank AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY registration_date DESC NULLS LAST, ingestion_ts DESC NULLS LAST,
                 customer_name DESC NULLS LAST, city DESC NULLS LAST, CAST(registration_date AS VARCHAR) DESC NULLS LAST,
                 customer_status DESC NULLS LAST, customer_segment DESC NULLS LAST, email DESC NULLS LAST,
                 phone_number DESC NULLS LAST, CAST(birth_date AS VARCHAR) DESC NULLS LAST, occupation DESC NULLS LAST,
                 income_band DESC NULLS LAST, kyc_status DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM cust_typed
),
run1_rank AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY registration_date DESC NULLS LAST, ingestion_ts DESC NULLS LAST,
                 customer_name DESC NULLS LAST, city DESC NULLS LAST, CAST(registration_date AS VARCHAR) DESC NULLS LAST,
                 customer_status DESC NULLS LAST, customer_segment DESC NULLS LAST, email DESC NULLS LAST,
                 phone_number DESC NULLS LAST, CAST(birth_date AS VARCHAR) DESC NULLS LAST, occupation DESC NULLS LAST,
                 income_band DESC NULLS LAST, kyc_status DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM cust_typed WHERE ingestion_ts < TIMESTAMP '2026-01-01 00:00:00'
),
run1 AS (SELECT * EXCLUDE (rn, ingestion_ts, source_file) FROM run1_rank WHERE rn = 1),
run2 AS (SELECT * EXCLUDE (rn, ingestion_ts, source_file) FROM cust_rank WHERE rn = 1),
changed AS (
    SELECT o.customer_id,
           c.customer_id IS NULL
           OR o.email IS DISTINCT FROM c.email OR o.phone_number IS DISTINCT FROM c.phone_number
           OR o.birth_date IS DISTINCT FROM c.birth_date OR o.occupation IS DISTINCT FROM c.occupation
           OR o.income_band IS DISTINCT FROM c.income_band OR o.kyc_status IS DISTINCT FROM c.kyc_status AS closes,
           c.customer_id IS NOT NULL AS reopens
    FROM run1 o LEFT JOIN run2 c ON o.customer_id = c.customer_id
),
snap AS (
    SELECT o.*, md5(o.customer_id || '|' || '2026-01-01 00:00:00') AS scd_id,
           TIMESTAMP '2026-01-01 00:00:00' AS valid_from,
           CASE WHEN ch.closes THEN TIMESTAMP '2026-06-03 12:00:00' END AS valid_to
    FROM run1 o JOIN changed ch USING (customer_id)
    UNION ALL
    SELECT c.*, md5(c.customer_id || '|' || '2026-06-03 12:00:00'), TIMESTAMP '2026-06-03 12:00:00', NULL
    FROM run2 c
    WHERE c.customer_id NOT IN (SELECT customer_id FROM run1)
       OR c.customer_id IN (SELECT customer_id FROM changed WHERE closes AND reopens)
),
dim_customer AS (
    SELECT CAST(('0x' || substr(md5(scd_id), 1, 15)) AS BIGINT) AS customer_sk, customer_id,
           CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY customer_id) THEN TIMESTAMP '1900-01-01 00:00:00' ELSE valid_from END AS valid_from,
           valid_to
    FROM snap
),
br_latest AS (
    SELECT branch_id FROM raw_branches GROUP BY branch_id
),
fact AS (
    SELECT md5(s.transaction_id || '-' || coalesce(strftime(s.updated_at, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS transaction_pk,
           s.transaction_id,
           coalesce((SELECT max_by(d.customer_sk, d.valid_from) FROM dim_customer d
                     WHERE d.customer_id = s.customer_id AND d.valid_from <= s.transaction_ts
                       AND (d.valid_to IS NULL OR s.transaction_ts < d.valid_to)), -1) AS customer_sk,
           CASE WHEN s.branch_id IN (SELECT branch_id FROM br_latest) THEN CAST(('0x' || substr(md5(s.branch_id), 1, 15)) AS BIGINT) ELSE -1 END AS branch_sk,
           CASE WHEN s.transaction_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
                THEN CAST(strftime(s.transaction_date, '%Y%m%d') AS BIGINT) ELSE -1 END AS date_sk,
           CASE WHEN s.rate_date IS NOT NULL
                THEN CAST(('0x' || substr(md5(s.currency || '|' || strftime(s.rate_date, '%Y-%m-%d')), 1, 15)) AS BIGINT) ELSE -1 END AS rate_sk,
           s.amount_original, s.currency, s.amount_idr, s.payment_method, s.transaction_status, s.channel,
           s.merchant_category, s.device_type, s.fraud_flag, s.promo_code, s.transaction_ts, s.updated_at,
           s.dq_reason IS NOT NULL AS is_quarantined, s.dq_reason, TIMESTAMP '2026-06-03 12:00:00' AS loaded_at
    FROM stg s
)
