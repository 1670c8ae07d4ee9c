-- Per attribute, duplicated customer ids holding more than one value.
WITH g AS (
    SELECT customer_id,
           count(DISTINCT coalesce(customer_name, '')) > 1 AS customer_name,
           count(DISTINCT coalesce(city, '')) > 1 AS city,
           count(DISTINCT coalesce(registration_date, '')) > 1 AS registration_date,
           count(DISTINCT coalesce(customer_status, '')) > 1 AS customer_status,
           count(DISTINCT coalesce(customer_segment, '')) > 1 AS customer_segment,
           count(DISTINCT coalesce(email, '')) > 1 AS email,
           count(DISTINCT coalesce(phone_number, '')) > 1 AS phone_number,
           count(DISTINCT coalesce(birth_date, '')) > 1 AS birth_date,
           count(DISTINCT coalesce(occupation, '')) > 1 AS occupation,
           count(DISTINCT coalesce(income_band, '')) > 1 AS income_band,
           count(DISTINCT coalesce(kyc_status, '')) > 1 AS kyc_status
    FROM raw_customers GROUP BY customer_id HAVING count(*) > 1
)
UNPIVOT (SELECT count(*) FILTER (WHERE customer_name) AS customer_name, count(*) FILTER (WHERE city) AS city,
                count(*) FILTER (WHERE registration_date) AS registration_date,
                count(*) FILTER (WHERE customer_status) AS customer_status,
                count(*) FILTER (WHERE customer_segment) AS customer_segment, count(*) FILTER (WHERE email) AS email,
                count(*) FILTER (WHERE phone_number) AS phone_number, count(*) FILTER (WHERE birth_date) AS birth_date,
                count(*) FILTER (WHERE occupation) AS occupation, count(*) FILTER (WHERE income_band) AS income_band,
                count(*) FILTER (WHERE kyc_status) AS kyc_status FROM g)
ON COLUMNS(*) INTO NAME attribute VALUE conflicting_ids
