-- Rule failures of raw rows (before dedup) per load day.
WITH t AS (
    SELECT CAST(ingestion_ts AS DATE) AS load_day, amount, customer_id, branch_id, transaction_status,
           CAST(try_strptime(trim(transaction_date), '%Y-%m-%d %H:%M:%S') AS DATE) AS tdate
    FROM raw_transactions
), tags AS (
    SELECT load_day, unnest([
        CASE WHEN amount IS NULL THEN 'null_amount' END,
        CASE WHEN amount < 0 THEN 'negative_amount' END,
        CASE WHEN tdate > DATE '2026-06-03' THEN 'future_date' END,
        CASE WHEN customer_id = 'C99999' THEN 'broken_fk_customer' END,
        CASE WHEN branch_id = 'B999' THEN 'broken_fk_branch' END,
        CASE WHEN transaction_status = 'SUCCESS' AND amount < 0 THEN 'status_amount_conflict' END]) AS reason
    FROM t
)
SELECT load_day, reason, count(*) AS rows FROM tags WHERE reason IS NOT NULL GROUP BY 1, 2
