-- uses: fact
SELECT s.transaction_id, s.customer_id, s.transaction_ts, f.customer_sk
FROM stg s JOIN fact f USING (transaction_id)
