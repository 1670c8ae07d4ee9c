-- uses: fact
SELECT (SELECT count(DISTINCT transaction_id) FROM raw_transactions) AS raw_distinct, count(*) AS fact_rows,
       (SELECT count(DISTINCT transaction_id) FROM raw_transactions) - count(*) AS missing_rows
FROM fact
