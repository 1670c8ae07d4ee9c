-- Duplicate-key profile of raw transactions and customers.
WITH t AS (
    SELECT transaction_id, count(*) AS n, count(DISTINCT coalesce(updated_at, '')) AS v FROM raw_transactions
    WHERE transaction_id IS NOT NULL GROUP BY 1
), c AS (
    SELECT customer_id, count(*) AS n, count(DISTINCT coalesce(registration_date, '')) AS v FROM raw_customers
    WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT 'raw_transactions' AS table_name, count(*) FILTER (WHERE n > 1) AS duplicated_ids,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_involved, count(*) AS unique_ids,
       count(*) FILTER (WHERE n > 1 AND v > 1) AS version_conflicts FROM t
UNION ALL
SELECT 'raw_customers', count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0), count(*),
       count(*) FILTER (WHERE n > 1 AND v > 1) FROM c
