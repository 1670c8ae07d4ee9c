-- uses: fact
SELECT transaction_id, is_quarantined, dq_reason FROM fact
WHERE (is_quarantined AND dq_reason IS NULL) OR (NOT is_quarantined AND dq_reason IS NOT NULL)
