-- uses: flagged_rows
WITH per_load AS (
    FROM flagged_rows
    WHERE flaw IS NULL
    QUALIFY id = max(id) OVER (PARTITION BY contract, bar_time, loaded_at)
),
changes AS (
    FROM per_load
    QUALIFY numbers IS DISTINCT FROM
        lag(numbers) OVER (PARTITION BY contract, bar_time ORDER BY loaded_at)
)
SELECT
    contract,
    bar_time,
    (row_number() OVER by_load)::INTEGER AS version_no,
    open_price, high_price, low_price, close_price, volume,
    loaded_at AS valid_from,
    lead(loaded_at) OVER by_load AS valid_to
FROM changes
WINDOW by_load AS (PARTITION BY contract, bar_time ORDER BY loaded_at)
QUALIFY count(*) OVER (PARTITION BY contract, bar_time) > 1
