-- Sentinel and truly unmatched foreign keys (NULL read as blank).
SELECT 'customer_id' AS key_column,
       count(*) FILTER (WHERE customer_id = 'C99999') AS sentinel_rows,
       (SELECT coalesce(bool_or(customer_id = 'C99999'), false) FROM raw_customers) AS parent_has_sentinel,
       count(*) FILTER (WHERE coalesce(customer_id, '') NOT IN (SELECT coalesce(customer_id, '') FROM raw_customers)) AS unmatched_rows
FROM raw_transactions
UNION ALL
SELECT 'branch_id',
       count(*) FILTER (WHERE branch_id = 'B999'),
       (SELECT coalesce(bool_or(branch_id = 'B999'), false) FROM raw_branches),
       count(*) FILTER (WHERE coalesce(branch_id, '') NOT IN (SELECT coalesce(branch_id, '') FROM raw_branches))
FROM raw_transactions
