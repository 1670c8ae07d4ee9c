-- uses: fact
SELECT (SELECT count(DISTINCT transaction_id) FROM raw_transactions) AS source_unique_tx,
       count(*) AS fixed_row_count,
       count(*) FILTER (WHERE customer_sk = -1) AS unknown_customer,
       count(*) FILTER (WHERE branch_sk = -1) AS unknown_branch,
       count(*) FILTER (WHERE date_sk = -1) AS unknown_date,
       count(*) FILTER (WHERE rate_sk = -1) AS unknown_rate
FROM fact
