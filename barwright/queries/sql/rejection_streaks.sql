-- uses: ingest_log_parse
WITH counted AS (
    SELECT *, outcome <> 'LOADED' AS failed, count(*) FILTER (outcome = 'LOADED') OVER (
        PARTITION BY source_file ORDER BY logged_at, log_id, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS loads_before
    FROM ingest_log_parse
    WHERE outcome <> 'OTHER'
)
SELECT
    source_file,
    row_number() OVER (PARTITION BY source_file ORDER BY loads_before) AS streak_no,
    min(logged_at) FILTER (failed) AS first_at,
    max(logged_at) FILTER (failed) AS last_at,
    count(*) FILTER (failed) AS n_failures,
    last(outcome ORDER BY logged_at, log_id, line_no) FILTER (failed) AS last_outcome,
    min(logged_at) FILTER (NOT failed) AS fixed_at
FROM counted
GROUP BY source_file, loads_before
HAVING bool_or(failed)
