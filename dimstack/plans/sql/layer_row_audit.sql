-- uses: fact
SELECT 'raw' AS layer, (SELECT count(*) FROM raw_transactions) AS row_count
UNION ALL SELECT 'staging', (SELECT count(*) FROM stg)
UNION ALL SELECT 'fact', (SELECT count(*) FROM fact)
UNION ALL SELECT 'fact_quarantined', (SELECT count(*) FROM fact WHERE is_quarantined)
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM stg WHERE dq_reason IS NOT NULL)
