-- Frequency of fraud flag and upper-cased currency, NULL as its own value.
SELECT 'fraud_flag' AS column_name, fraud_flag AS value, count(*) AS rows FROM raw_transactions GROUP BY fraud_flag
UNION ALL
SELECT 'currency', upper(currency), count(*) FROM raw_transactions GROUP BY upper(currency)
