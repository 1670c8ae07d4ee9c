-- Each day judged on its own, with the mart as its last finished run left it.
WITH runs AS (SELECT *, CAST(started_at AS DATE) AS day FROM run_log WHERE job_name = 'warehouse-build-daily'),
days AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM runs), DATE '2026-06-02', INTERVAL 1 DAY)) AS DATE) AS day),
loads AS (SELECT ingestion_ts, max(try_strptime(trim(updated_at), '%Y-%m-%d %H:%M:%S')) AS changed_at FROM raw_transactions GROUP BY ALL),
judged AS (
    SELECT d.day,
        coalesce((SELECT bool_and(status = 'SUCCESS') FROM runs r WHERE r.day = d.day), false) AS run_success,
        coalesce((SELECT bool_or(status = 'SUCCESS' AND finished_at <= d.day + INTERVAL 4 HOUR) FROM runs r WHERE r.day = d.day), false) AS latency,
        (SELECT max(started_at) FROM runs r WHERE status = 'SUCCESS' AND finished_at <= d.day + INTERVAL 12 HOUR) AS run_at
    FROM days d
),
fresh AS (
    SELECT *, coalesce((SELECT max(changed_at) FROM loads WHERE ingestion_ts <= run_at) >= day + INTERVAL 12 HOUR - INTERVAL 24 HOUR, false) AS freshness
    FROM judged
),
counted AS (
    SELECT 'freshness' AS slo, freshness AS good, 0.99 AS target FROM fresh
    UNION ALL SELECT 'run_success', run_success, 0.99 FROM fresh
    UNION ALL SELECT 'latency', latency, 1 FROM fresh
)
SELECT slo, count(*) AS days, CAST(count(*) FILTER (good) AS BIGINT) AS good_days, count(*) FILTER (good) / count(*) AS attainment,
       CAST(any_value(target) AS DOUBLE) AS target, count(*) FILTER (good) / count(*) >= any_value(target) AS met
FROM counted GROUP BY slo
