-- uses: fact
SELECT transaction_id, currency, amount_original, rate_to_idr, amount_idr FROM stg
