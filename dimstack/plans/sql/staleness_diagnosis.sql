-- uses: fact
, m AS (SELECT max(updated_at) AS max_updated_at FROM fact),
r AS (SELECT max(finished_at) AS last_success_at FROM run_log WHERE status = 'SUCCESS' AND job_name = 'warehouse-build-daily'),
h AS (
    SELECT max_updated_at, last_success_at,
           CAST(trunc(epoch_us(TIMESTAMP '2026-06-03 12:00:00' - max_updated_at) / 3.6e9) AS BIGINT) AS mart_lag_hours,
           CAST(trunc(epoch_us(TIMESTAMP '2026-06-03 12:00:00' - last_success_at) / 3.6e9) AS BIGINT) AS run_lag_hours
    FROM m, r
)
SELECT max_updated_at, mart_lag_hours, last_success_at, run_lag_hours,
       CASE WHEN mart_lag_hours > 24 AND run_lag_hours <= 24 THEN 'source_delay'
            WHEN mart_lag_hours > 24 AND run_lag_hours > 24 THEN 'pipeline_failure'
            WHEN mart_lag_hours <= 24 AND run_lag_hours > 24 THEN 'orchestrator_broken_but_data_current'
            ELSE 'healthy' END AS diagnosis
FROM h
