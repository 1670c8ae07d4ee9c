-- Transaction ids delivered more than once, with distinct change texts.
SELECT transaction_id, count(*) AS row_count, count(DISTINCT updated_at) AS distinct_versions
FROM raw_transactions
GROUP BY transaction_id
HAVING count(*) > 1
ORDER BY row_count DESC, transaction_id
LIMIT 50
