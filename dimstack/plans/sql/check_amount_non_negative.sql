-- uses: fact
SELECT transaction_id, amount_original, is_quarantined, dq_reason FROM fact
WHERE amount_original < 0 AND NOT coalesce(is_quarantined, false)
