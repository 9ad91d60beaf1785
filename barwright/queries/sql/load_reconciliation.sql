-- uses: ingest_log_parse
WITH evidence AS (
    SELECT source_file, loaded_at AS moment, 'row' AS kind FROM bronze_bars
    UNION ALL
    SELECT regexp_replace(file_name, '\.txt$', ''), loaded_at, 'commit' FROM load_commits
    UNION ALL
    SELECT source_file, logged_at, 'success' FROM ingest_log_parse WHERE outcome = 'LOADED'
),
moments AS (
    SELECT
        source_file,
        count(*) FILTER (kind = 'row') AS n_rows,
        bool_or(kind = 'commit') AS recorded,
        bool_or(kind = 'success') AS logged
    FROM evidence
    GROUP BY source_file, moment
)
SELECT
    source_file,
    count(*) FILTER (n_rows > 0) AS n_loads,
    count(*) FILTER (recorded) AS n_commits,
    count(*) FILTER (logged) AS n_successes,
    count(*) FILTER (n_rows > 0 AND NOT recorded) AS n_unrecorded,
    count(*) FILTER (n_rows = 0 AND recorded) AS n_lost,
    sum(if(recorded, 0, n_rows))::BIGINT AS unrecorded_rows,
    n_unrecorded + n_lost = 0 AND n_successes = n_commits AS consistent
FROM moments
GROUP BY source_file
