-- Type-1 branch dimension from the latest delivery of each branch.
WITH latest AS (
    SELECT * FROM raw_branches
    QUALIFY row_number() OVER (
        PARTITION BY branch_id
        ORDER BY ingestion_ts DESC NULLS LAST, branch_name DESC NULLS LAST, region DESC NULLS LAST,
                 branch_status DESC NULLS LAST, branch_type DESC NULLS LAST, opening_date DESC NULLS LAST,
                 manager_name DESC NULLS LAST, city DESC NULLS LAST, source_file DESC NULLS LAST) = 1
)
SELECT CAST(('0x' || substr(md5(branch_id), 1, 15)) AS BIGINT) AS branch_sk, branch_id, branch_name,
       upper(region) AS region, upper(branch_status) AS branch_status, upper(branch_type) AS branch_type,
       CAST(try_strptime(trim(opening_date), '%Y-%m-%d') AS DATE) AS opening_date, manager_name, city,
       NOT (lower(branch_name) LIKE '%' || replace(lower(city), '\', '\\') || '%' ESCAPE '\') AS branch_name_city_mismatch
FROM latest
UNION ALL
SELECT -1, 'UNKNOWN', 'Unknown Branch', NULL, NULL, NULL, NULL, NULL, NULL, NULL
