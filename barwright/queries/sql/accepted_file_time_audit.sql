-- uses: bronze_append
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(bar_timestamp, '\d{8} ([01]\d|2[0-3])[0-5]\d[0-5]\d')
        AND NOT starts_with(bar_timestamp, '0000')
        THEN try_strptime(bar_timestamp, '%Y%m%d %H%M%S')
    END AS bar_time
    FROM bronze_append
),
ordered AS (
    SELECT *, lag(bar_time IGNORE NULLS) OVER (
        PARTITION BY folder, source_file ORDER BY line_no) AS previous
    FROM timed
)
SELECT
    folder,
    source_file,
    count(*) AS n_lines,
    count(*) - count(bar_time) AS n_invalid,
    count(*) FILTER (bar_time::DATE NOT BETWEEN window_start AND expiry) AS n_outside,
    count(*) FILTER (bar_time < previous) AS n_backward,
    count(bar_time) - count(DISTINCT bar_time) AS n_repeated
FROM ordered JOIN contract_windows ON contract = source_file
GROUP BY folder, source_file
