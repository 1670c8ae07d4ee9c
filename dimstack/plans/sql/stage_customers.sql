-- Staged customers: one typed row per id, latest registration then load,
-- remaining ties broken by the greatest values as text (NULL lowest).
WITH typed AS (
    SELECT customer_id, customer_name, city,
           CAST(try_strptime(trim(registration_date), '%Y-%m-%d %H:%M:%S') AS DATE) AS registration_date,
           upper(customer_status) AS customer_status, upper(customer_segment) AS customer_segment,
           email, phone_number,
           CAST(try_strptime(trim(birth_date), '%Y-%m-%d') AS DATE) AS birth_date,
           occupation, income_band, upper(kyc_status) AS kyc_status, ingestion_ts, source_file
    FROM raw_customers
)
SELECT * FROM typed
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY registration_date DESC NULLS LAST, ingestion_ts DESC NULLS LAST,
             customer_name DESC NULLS LAST, city DESC NULLS LAST, CAST(registration_date AS VARCHAR) DESC NULLS LAST,
             customer_status DESC NULLS LAST, customer_segment DESC NULLS LAST, email DESC NULLS LAST,
             phone_number DESC NULLS LAST, CAST(birth_date AS VARCHAR) DESC NULLS LAST, occupation DESC NULLS LAST,
             income_band DESC NULLS LAST, kyc_status DESC NULLS LAST, source_file DESC NULLS LAST) = 1
