WITH marked AS (
    SELECT *, CASE WHEN regexp_matches(
            log_line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3} [A-Z]+ ')
        AND NOT starts_with(log_line, '0000')
        THEN try_strptime(left(log_line, 23), '%Y-%m-%d %H:%M:%S,%g')
    END AS logged_at
    FROM ingest_log
),
grouped AS (
    SELECT
        *,
        count(logged_at) OVER (PARTITION BY log_id ORDER BY line_no) AS entry_no,
        if(logged_at IS NULL, log_line, regexp_replace(log_line, '^.{24}[A-Z]+ ', '')) AS text
    FROM marked
),
entries AS (
    SELECT
        log_id,
        min(line_no) AS line_no,
        min(logged_at) AS logged_at,
        split_part(arg_min(log_line, line_no), ' ', 3) AS level,
        arg_min(text, line_no) AS head,
        string_agg(text, chr(10) ORDER BY line_no) AS message
    FROM grouped
    WHERE entry_no > 0
    GROUP BY log_id, entry_no
),
with_names AS (
    SELECT *, nullif(
        regexp_extract(head, '(?s)^Successfully Ingested (.*)', 1) || regexp_extract(
            head,
            '(?s)^(?:(?:Contract|Date range) validation failed|Unexpected error during ingestion)'
                || ' for (.*?): ',
            1),
        '') AS source_file
    FROM entries
)
SELECT
    log_id,
    line_no,
    logged_at,
    level,
    CASE
        WHEN source_file IS NULL THEN 'OTHER'
        WHEN head LIKE 'Successfully%' THEN 'LOADED'
        WHEN head LIKE 'Contract%' THEN 'NAME'
        WHEN head LIKE 'Date%' THEN 'DATE_RANGE'
        ELSE 'UNEXPECTED'
    END AS outcome,
    source_file,
    message
FROM with_names
