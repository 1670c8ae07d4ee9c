-- Naive three-way inner join size against the raw row count.
SELECT (SELECT count(*) FROM raw_transactions) AS raw_transactions,
       count(*) AS after_inner_join,
       count(*) - (SELECT count(*) FROM raw_transactions) AS net_delta
FROM raw_transactions t
JOIN raw_customers c ON t.customer_id = c.customer_id
JOIN raw_branches b ON t.branch_id = b.branch_id
