-- Branch rows whose name lacks the trimmed city as a literal substring.
SELECT branch_id, branch_name, city, ingestion_ts
FROM raw_branches
WHERE NOT coalesce(branch_name IS NOT NULL AND trim(city) <> '' AND contains(upper(branch_name), upper(trim(city))), false)
