-- Name lacks the city, case-insensitive, with LIKE wildcards in the city.
SELECT branch_id, branch_name, city, ingestion_ts,
       NOT (lower(branch_name) LIKE '%' || replace(lower(city), '\', '\\') || '%' ESCAPE '\') AS mismatch
FROM raw_branches
