-- uses: fact
, ct AS (
    SELECT customer_id, upper(customer_status) AS customer_status, upper(customer_segment) AS customer_segment,
           upper(kyc_status) AS kyc_status, income_band FROM cust_rank WHERE rn = 1
), bad AS (
    SELECT 'stage_transactions' AS table_name, 'payment_method' AS column_name, payment_method AS value FROM stg
    WHERE payment_method NOT IN ('Cash', 'Credit Card', 'Debit Card', 'QRIS', 'Transfer')
    UNION ALL SELECT 'stage_transactions', 'transaction_status', transaction_status FROM stg WHERE transaction_status NOT IN ('SUCCESS', 'PENDING', 'FAILED')
    UNION ALL SELECT 'stage_transactions', 'channel', channel FROM stg WHERE channel NOT IN ('BRANCH', 'MOBILE', 'PARTNER', 'WEB')
    UNION ALL SELECT 'stage_transactions', 'merchant_category', merchant_category FROM stg
              WHERE merchant_category NOT IN ('ELECTRONICS', 'FASHION', 'FOOD', 'GROCERY', 'TRAVEL')
    UNION ALL SELECT 'stage_transactions', 'device_type', device_type FROM stg WHERE device_type NOT IN ('ANDROID', 'IOS', 'WEB')
    UNION ALL SELECT 'stage_transactions', 'currency', currency FROM stg WHERE currency NOT IN ('USD', 'IDR')
    UNION ALL SELECT 'stage_customers', 'customer_status', customer_status FROM ct WHERE customer_status NOT IN ('ACTIVE', 'INACTIVE')
    UNION ALL SELECT 'stage_customers', 'customer_segment', customer_segment FROM ct WHERE customer_segment NOT IN ('GOLD', 'PLATINUM', 'SILVER')
    UNION ALL SELECT 'stage_customers', 'kyc_status', kyc_status FROM ct WHERE kyc_status NOT IN ('PENDING', 'REJECTED', 'VERIFIED')
    UNION ALL SELECT 'stage_customers', 'income_band', income_band FROM ct WHERE income_band NOT IN ('<5M', '5M-10M', '10M-20M', '>20M')
)
SELECT table_name, column_name, value, count(*) AS rows FROM bad GROUP BY ALL
