-- uses: fact
, branch AS (
    SELECT CAST(('0x' || substr(md5(branch_id), 1, 15)) AS BIGINT) AS branch_sk, upper(region) AS region FROM raw_branches
    QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY ingestion_ts DESC NULLS LAST, branch_name DESC NULLS LAST, region DESC NULLS LAST) = 1
),
version AS (SELECT DISTINCT CAST(('0x' || substr(md5(scd_id), 1, 15)) AS BIGINT) AS customer_sk, customer_id, customer_segment FROM snap),
paid AS (
    SELECT CAST(date_trunc('month', f.transaction_ts) AS DATE) AS month, b.region, v.customer_segment, v.customer_id, f.amount_idr
    FROM fact f LEFT JOIN branch b USING (branch_sk) LEFT JOIN version v USING (customer_sk)
    WHERE f.transaction_status = 'SUCCESS' AND NOT f.is_quarantined
),
levels AS (
    SELECT month, false AS all_regions, region, false AS all_segments, customer_segment, customer_id, amount_idr FROM paid
    UNION ALL SELECT month, true, NULL, false, customer_segment, customer_id, amount_idr FROM paid
    UNION ALL SELECT month, false, region, true, NULL, customer_id, amount_idr FROM paid
    UNION ALL SELECT month, true, NULL, true, NULL, customer_id, amount_idr FROM paid
)
SELECT month, all_regions, region, all_segments, customer_segment, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       sum(amount_idr) AS revenue_idr
FROM levels GROUP BY ALL
