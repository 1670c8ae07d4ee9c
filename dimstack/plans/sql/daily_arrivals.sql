-- uses: fact
SELECT CAST(updated_at AS DATE) AS load_day, count(*) AS rows_loaded, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM fact WHERE updated_at >= TIMESTAMP '2026-06-03 12:00:00' - INTERVAL 14 DAY
GROUP BY 1
