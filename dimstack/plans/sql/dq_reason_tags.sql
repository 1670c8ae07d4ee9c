-- uses: fact
SELECT s.transaction_id, t.amount IS NULL AS is_null_amount, t.amount < 0 AS is_negative_amount,
       t.tdate > DATE '2026-06-03' AS is_future_dated, t.customer_id = 'C99999' AS is_broken_cust_fk,
       t.branch_id = 'B999' AS is_broken_branch_fk, t.transaction_status = 'SUCCESS' AND t.amount < 0 AS is_status_amount_conflict,
       s.dq_reason
FROM stg s JOIN typed t USING (transaction_id)
