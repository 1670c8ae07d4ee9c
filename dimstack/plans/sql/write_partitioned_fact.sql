-- uses: fact
SELECT CAST(transaction_ts AS DATE) AS partition_date, count(*) AS rows, count(DISTINCT customer_sk) AS distinct_customers,
       CAST(sum(amount_idr) AS DECIMAL(38,8)) AS amount_idr_total
FROM fact GROUP BY 1
