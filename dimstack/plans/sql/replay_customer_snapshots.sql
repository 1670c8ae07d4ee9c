-- Replayed customer history: one snapshot run per load day.
WITH typed AS (
    SELECT customer_id, customer_name, city,
           CAST(try_strptime(trim(registration_date), '%Y-%m-%d %H:%M:%S') AS DATE) AS registration_date,
           upper(customer_status) AS customer_status, upper(customer_segment) AS customer_segment,
           email, phone_number, CAST(try_strptime(trim(birth_date), '%Y-%m-%d') AS DATE) AS birth_date,
           occupation, income_band, upper(kyc_status) AS kyc_status, ingestion_ts, source_file,
           CAST(ingestion_ts AS DATE) AS d
    FROM raw_customers
), runs AS (SELECT d, max(ingestion_ts) AS run_ts FROM typed GROUP BY d),
staged_as_of AS (
    -- staged row of each customer as of each day it received rows
    SELECT k.customer_id, k.d, t.*
    FROM (SELECT DISTINCT customer_id, d FROM typed) k
    JOIN typed t ON t.customer_id = k.customer_id AND t.d <= k.d
    QUALIFY row_number() OVER (
        PARTITION BY k.customer_id, k.d
        ORDER BY t.registration_date DESC NULLS LAST, t.ingestion_ts DESC NULLS LAST,
                 t.customer_name DESC NULLS LAST, t.city DESC NULLS LAST, CAST(t.registration_date AS VARCHAR) DESC NULLS LAST,
                 t.customer_status DESC NULLS LAST, t.customer_segment DESC NULLS LAST, t.email DESC NULLS LAST,
                 t.phone_number DESC NULLS LAST, CAST(t.birth_date AS VARCHAR) DESC NULLS LAST, t.occupation DESC NULLS LAST,
                 t.income_band DESC NULLS LAST, t.kyc_status DESC NULLS LAST, CAST(t.ingestion_ts AS VARCHAR) DESC NULLS LAST,
                 t.source_file DESC NULLS LAST) = 1
), seq AS (
    SELECT a.customer_id, a.customer_name, a.city, a.registration_date, a.customer_status, a.customer_segment, a.email,
           a.phone_number, a.birth_date, a.occupation, a.income_band, a.kyc_status, r.run_ts,
           lag(r.run_ts) OVER w IS NULL AS first_run,
           a.email IS DISTINCT FROM lag(a.email) OVER w OR a.phone_number IS DISTINCT FROM lag(a.phone_number) OVER w
           OR a.birth_date IS DISTINCT FROM lag(a.birth_date) OVER w OR a.occupation IS DISTINCT FROM lag(a.occupation) OVER w
           OR a.income_band IS DISTINCT FROM lag(a.income_band) OVER w OR a.kyc_status IS DISTINCT FROM lag(a.kyc_status) OVER w AS changed
    FROM staged_as_of a JOIN runs r ON a.d = r.d
    WINDOW w AS (PARTITION BY a.customer_id ORDER BY r.run_ts)
)
SELECT customer_id, customer_name, city, registration_date, customer_status, customer_segment, email, phone_number,
       birth_date, occupation, income_band, kyc_status,
       md5(customer_id || '|' || strftime(run_ts, '%Y-%m-%d %H:%M:%S')) AS scd_id, run_ts AS valid_from,
       lead(run_ts) OVER (PARTITION BY customer_id ORDER BY run_ts) AS valid_to
FROM seq WHERE first_run OR changed
