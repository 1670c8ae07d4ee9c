-- Naive customer join reaching several emails, income bands or KYC values.
SELECT t.transaction_id, t.customer_id, count(DISTINCT c.email) AS distinct_emails,
       count(DISTINCT c.income_band) AS distinct_income_bands, count(DISTINCT c.kyc_status) AS distinct_kyc
FROM raw_transactions t JOIN raw_customers c ON t.customer_id = c.customer_id
GROUP BY 1, 2
HAVING count(DISTINCT c.email) > 1 OR count(DISTINCT c.income_band) > 1 OR count(DISTINCT c.kyc_status) > 1
ORDER BY distinct_kyc DESC, transaction_id, customer_id
LIMIT 20
