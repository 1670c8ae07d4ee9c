-- Builds that count for a node, its failures, and the open series of them.
WITH entries AS (SELECT invocation_id, generated_at, unnest(results) AS e FROM build_results),
nodes AS (
    SELECT e.unique_id AS unique_id, invocation_id, generated_at, bool_or(e.status IN ('error', 'fail')) AS failed
    FROM entries WHERE e.unique_id IS NOT NULL AND e.status IS NOT NULL
    GROUP BY ALL HAVING NOT bool_and(e.status = 'skipped')
),
series AS (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY generated_at DESC, invocation_id DESC) AS back,
           sum(CASE WHEN failed THEN 0 ELSE 1 END) OVER (PARTITION BY unique_id ORDER BY generated_at DESC, invocation_id DESC) AS passed_since
    FROM nodes
)
SELECT unique_id, count(*) AS builds, CAST(count(*) FILTER (failed) AS BIGINT) AS failed_builds,
       bool_or(failed AND back = 1) AS failing, min(generated_at) FILTER (passed_since = 0) AS failing_since
FROM series GROUP BY unique_id
