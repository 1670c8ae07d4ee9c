-- Deterministic latest raw row per customer.
SELECT * FROM raw_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY CAST(try_strptime(trim(registration_date), '%Y-%m-%d %H:%M:%S') AS DATE) DESC NULLS LAST,
             ingestion_ts DESC NULLS LAST,
             customer_name DESC NULLS LAST, city DESC NULLS LAST, registration_date DESC NULLS LAST,
             customer_status DESC NULLS LAST, customer_segment DESC NULLS LAST, email DESC NULLS LAST,
             phone_number DESC NULLS LAST, birth_date DESC NULLS LAST, occupation DESC NULLS LAST,
             income_band DESC NULLS LAST, kyc_status DESC NULLS LAST, source_file DESC NULLS LAST) = 1
