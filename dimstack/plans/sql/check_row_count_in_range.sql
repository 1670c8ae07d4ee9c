-- uses: fact
, daily AS (
    SELECT CAST(transaction_ts AS DATE) AS d, count(*) AS n FROM fact
    WHERE CAST(transaction_ts AS DATE) BETWEEN DATE '2026-05-27' AND DATE '2026-06-03' GROUP BY 1
), v AS (
    SELECT CAST(sum(n) FILTER (WHERE d = DATE '2026-06-03') AS BIGINT) AS today_rows,
           CAST(avg(n) FILTER (WHERE d < DATE '2026-06-03') AS DOUBLE) AS mean7 FROM daily
)
SELECT today_rows, mean7,
       CASE WHEN today_rows IS NULL OR mean7 IS NULL THEN true
            ELSE NOT (today_rows < 0.5 * mean7 OR today_rows > 2 * mean7) END AS passed
FROM v
