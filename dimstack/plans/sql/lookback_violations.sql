-- uses: fact
SELECT transaction_id, transaction_ts, updated_at, CAST(trunc(epoch_us(updated_at - transaction_ts) / 8.64e10) AS BIGINT) AS lag_days
FROM stg WHERE trunc(epoch_us(updated_at - transaction_ts) / 8.64e10) > 3
