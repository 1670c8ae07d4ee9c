-- Share of INACTIVE rows, ignoring case.
SELECT 'raw_customers' AS table_name, count(*) FILTER (WHERE upper(customer_status) = 'INACTIVE') AS inactive_rows,
       count(*) AS total_rows,
       CAST(count(*) FILTER (WHERE upper(customer_status) = 'INACTIVE') AS DOUBLE) / nullif(count(*), 0) AS share
FROM raw_customers
UNION ALL
SELECT 'raw_branches', count(*) FILTER (WHERE upper(branch_status) = 'INACTIVE'), count(*),
       CAST(count(*) FILTER (WHERE upper(branch_status) = 'INACTIVE') AS DOUBLE) / nullif(count(*), 0)
FROM raw_branches
