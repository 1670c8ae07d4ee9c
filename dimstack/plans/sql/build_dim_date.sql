-- Daily calendar 2020-01-01..2030-12-31 with an unknown member.
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_sk, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter, CAST(month(d) AS BIGINT) AS month,
       CAST(day(d) AS BIGINT) AS day, CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM range(DATE '2020-01-01', DATE '2030-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL
