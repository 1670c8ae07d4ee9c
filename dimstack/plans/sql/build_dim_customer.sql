-- uses: fact
SELECT CAST(('0x' || substr(md5(scd_id), 1, 15)) AS BIGINT) AS customer_sk, customer_id, customer_name, city,
       registration_date, customer_status, customer_segment, email, phone_number, birth_date, occupation, income_band,
       kyc_status,
       CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY customer_id) THEN TIMESTAMP '1900-01-01 00:00:00' ELSE valid_from END AS valid_from,
       valid_to, valid_to IS NULL AS is_current, scd_id
FROM snap
UNION ALL
SELECT -1, 'UNKNOWN', 'Unknown Customer', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       TIMESTAMP '1900-01-01 00:00:00', NULL, true, NULL
