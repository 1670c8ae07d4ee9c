-- uses: fact
, daily AS (
    SELECT CAST(transaction_ts AS DATE) AS d, count(*) AS n FROM fact
    WHERE CAST(transaction_ts AS DATE) BETWEEN DATE '2026-05-27' AND DATE '2026-06-03' GROUP BY 1
), v AS (
    SELECT coalesce(sum(n) FILTER (WHERE d = DATE '2026-06-03'), 0) AS today_count,
           avg(n) FILTER (WHERE d < DATE '2026-06-03') AS mean7 FROM daily
)
SELECT DATE '2026-06-03' AS check_date, CAST(today_count AS BIGINT) AS today_count, CAST(mean7 AS DOUBLE) AS trailing_7d_avg,
       CASE WHEN mean7 IS NULL OR mean7 = 0 THEN NULL ELSE today_count / mean7 END AS ratio_to_baseline,
       CASE WHEN today_count = 0 THEN 'NO_DATA_TODAY' WHEN today_count < 0.5 * mean7 THEN 'LOW_VOLUME'
            WHEN today_count > 2 * mean7 THEN 'HIGH_VOLUME' ELSE 'OK' END AS status
FROM v
