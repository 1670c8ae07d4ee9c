-- uses: fact
, tagged AS (
    SELECT unnest(string_split(dq_reason, '|')) AS reason,
           date_diff('day', CAST(transaction_ts AS DATE), DATE '2026-06-03') AS age, transaction_ts
    FROM fact WHERE is_quarantined
)
SELECT reason,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 1 THEN '0-1d' WHEN age <= 7 THEN '2-7d'
            WHEN age <= 30 THEN '8-30d' WHEN age <= 90 THEN '31-90d' ELSE '>90d' END AS age_band,
       count(*) AS rows, min(transaction_ts) AS oldest_transaction_ts
FROM tagged WHERE reason <> '' GROUP BY 1, 2
