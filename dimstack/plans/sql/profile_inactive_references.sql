-- uses: fact
, cs AS (SELECT customer_id, upper(customer_status) AS st FROM cust_rank WHERE rn = 1),
bs AS (SELECT branch_id, upper(branch_status) AS st FROM raw_branches
       QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY ingestion_ts DESC, branch_name DESC NULLS LAST, region DESC NULLS LAST,
               branch_status DESC NULLS LAST, branch_type DESC NULLS LAST, opening_date DESC NULLS LAST, manager_name DESC NULLS LAST,
               city DESC NULLS LAST, source_file DESC NULLS LAST) = 1)
SELECT (SELECT count(*) FROM raw_transactions WHERE customer_id IN (SELECT customer_id FROM cs WHERE st = 'INACTIVE')) AS to_inactive_customer,
       (SELECT count(*) FROM raw_transactions WHERE branch_id IN (SELECT branch_id FROM bs WHERE st = 'INACTIVE')) AS to_inactive_branch
