-- Raw columns outside the contract and lineage.
SELECT column_name AS new_or_unexpected_column FROM (DESCRIBE raw_transactions)
WHERE column_name NOT IN ('transaction_id', 'customer_id', 'branch_id', 'transaction_date', 'amount', 'payment_method',
                          'transaction_status', 'channel', 'updated_at', 'merchant_category', 'device_type', 'currency',
                          'fraud_flag', 'promo_code', 'ingestion_ts', 'source_file')
