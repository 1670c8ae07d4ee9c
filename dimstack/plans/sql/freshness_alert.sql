-- uses: fact
, m AS (SELECT max(updated_at) AS max_updated_at, count(*) AS n FROM fact),
b AS (
    SELECT CASE WHEN coalesce(list_bool_or(list_transform(results, lambda e: e.status IN ('error', 'fail'))), false) THEN 'failed'
                WHEN results IS NULL OR len(results) = 0 THEN 'unknown' ELSE 'success' END AS run_status
    FROM build_results ORDER BY generated_at DESC LIMIT 1
),
x AS (SELECT m.*, b.run_status, epoch_us(TIMESTAMP '2026-06-03 12:00:00' - max_updated_at) / 3.6e9 AS lag_hours FROM m, b)
SELECT max_updated_at, lag_hours, run_status,
       CASE WHEN run_status = 'failed' OR n = 0 OR lag_hours > 48 THEN 'CRITICAL' WHEN lag_hours > 24 THEN 'WARNING' ELSE 'OK' END AS status,
       CASE WHEN run_status = 'failed' THEN 'pipeline_failure' WHEN n = 0 THEN 'no_data'
            WHEN lag_hours > 24 THEN 'source_delay' ELSE 'healthy' END AS signal,
       CASE WHEN run_status = 'failed' OR n = 0 THEN 'data_engineering' WHEN lag_hours > 24 THEN 'operations' ELSE 'none' END AS alert_team,
       CAST(CASE WHEN run_status = 'failed' OR n = 0 OR lag_hours > 48 THEN 2 WHEN lag_hours > 24 THEN 1 ELSE 0 END AS INTEGER) AS severity
FROM x
