-- uses: fact
, lag AS (
    SELECT trunc(epoch_us(updated_at - transaction_ts) / 3.6e9) / 24.0 AS lag_days FROM stg
    WHERE updated_at IS NOT NULL AND transaction_ts IS NOT NULL
)
SELECT count(*) FILTER (WHERE lag_days > 1) AS late_rows,
       CAST(avg(lag_days) FILTER (WHERE lag_days > 1) AS DOUBLE) AS avg_lag_days,
       CAST(max(lag_days) FILTER (WHERE lag_days > 1) AS DOUBLE) AS max_lag_days
FROM lag
