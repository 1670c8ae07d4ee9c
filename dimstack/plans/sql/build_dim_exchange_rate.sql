-- Rate dimension with hashed keys and an unknown member.
SELECT DISTINCT CAST(('0x' || substr(md5(upper(currency) || '|' || strftime(rate_date, '%Y-%m-%d')), 1, 15)) AS BIGINT) AS rate_sk,
       upper(currency) AS currency, rate_date, rate_to_idr
FROM exchange_rates
UNION ALL
SELECT -1, 'UNKNOWN', NULL, NULL
