-- Amount defects over all raw rows.
SELECT count(*) FILTER (WHERE amount IS NULL) AS null_amount,
       count(*) FILTER (WHERE amount < 0) AS negative_amount,
       count(*) FILTER (WHERE amount = 0) AS zero_amount,
       min(amount) AS min_amount,
       count(*) FILTER (WHERE amount < 0 AND transaction_status = 'SUCCESS') AS negative_success,
       count(*) FILTER (WHERE promo_code IS NULL) AS null_promo_code
FROM raw_transactions
