-- uses: flagged_rows
WITH dates AS (
    SELECT DISTINCT
        source_file,
        bar_time::DATE AS bar_date,
        bar_time::DATE + [1, 1, 1, 1, 3, 2, 1][isodow(bar_time)] AS next_trading_day
    FROM flagged_rows
    WHERE bar_time IS NOT NULL
)
SELECT today.*, later.bar_date IS NOT NULL AS next_has_bars
FROM dates today
LEFT JOIN dates later
    ON later.source_file = today.source_file AND later.bar_date = today.next_trading_day
