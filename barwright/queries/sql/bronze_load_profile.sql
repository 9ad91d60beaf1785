-- uses: clean_bars
WITH loads AS (
    SELECT
        source_file,
        loaded_at,
        count(*) AS n_rows,
        list(bar_time) FILTER (flaw IS NULL) AS times,
        count(*) FILTER (id IN (SELECT id FROM clean_bars)) AS n_current
    FROM flagged_rows
    GROUP BY source_file, loaded_at
),
marked AS (
    SELECT *, max(list_max(times)) OVER (
        PARTITION BY source_file ORDER BY loaded_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM loads
)
SELECT
    source_file,
    loaded_at,
    n_rows,
    coalesce(len(times), 0) AS n_sound,
    list_min(times) AS first_time,
    list_max(times) AS last_time,
    date_diff('second', last_time, date_trunc('second', loaded_at)) AS lag_seconds,
    coalesce(len([t FOR t IN times IF t <= mark]), 0) AS n_late,
    n_current
FROM marked
