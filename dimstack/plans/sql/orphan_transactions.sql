-- uses: fact
SELECT 'customer' AS kind, transaction_id, customer_id AS key_value FROM stg
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'branch', transaction_id, branch_id FROM stg
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM raw_branches WHERE branch_id IS NOT NULL)
