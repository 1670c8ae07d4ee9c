-- Build status from per-node results.
SELECT invocation_id, generated_at,
       CASE WHEN coalesce(list_bool_or(list_transform(results, lambda e: e.status IN ('error', 'fail'))), false) THEN 'failed'
            WHEN results IS NULL OR len(results) = 0 THEN 'unknown'
            ELSE 'success' END AS run_status,
       CAST(coalesce(len(results), 0) AS INTEGER) AS entries
FROM build_results
