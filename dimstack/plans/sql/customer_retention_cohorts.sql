-- uses: fact
, paid AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_ts) AS DATE) AS month
    FROM stg WHERE transaction_status = 'SUCCESS' AND dq_reason IS NULL AND customer_id IS NOT NULL AND transaction_ts IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM paid GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(*) AS active_customers, count(*) / any_value(cohort_size) AS retention
FROM paid JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since
