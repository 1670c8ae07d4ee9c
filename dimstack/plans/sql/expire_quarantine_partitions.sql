-- uses: fact
SELECT CAST(updated_at AS DATE) AS partition_date, count(*) AS rows
FROM stg WHERE dq_reason IS NOT NULL AND updated_at IS NOT NULL AND CAST(updated_at AS DATE) >= DATE '2025-06-03'
GROUP BY 1
