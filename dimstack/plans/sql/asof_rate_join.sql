-- uses: fact
SELECT transaction_id, currency, transaction_date, rate_date, rate_to_idr FROM stg
