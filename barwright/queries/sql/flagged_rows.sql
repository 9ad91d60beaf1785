-- uses: delivery_months
-- The bronze rows with their time, trading day and first flaw.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(bar_timestamp, '\d{8} ([01]\d|2[0-3])[0-5]\d[0-5]\d')
        AND NOT starts_with(bar_timestamp, '0000')
        THEN try_strptime(bar_timestamp, '%Y%m%d %H%M%S')
    END AS bar_time
    FROM bronze_bars
)
SELECT
    timed.*,
    source_file AS contract,
    source_file[:-4] AS root,
    expiry,
    bar_time::DATE + [0, 0, 0, 0, 0, 2, 1][isodow(bar_time)] AS trade_date,
    [open_price, high_price, low_price, close_price, volume] AS numbers,
    CASE
        WHEN expiry IS NULL OR NOT regexp_full_match(source_file, '[A-Z]{2,4}\d\d') THEN 'BAD_CODE'
        WHEN bar_time IS NULL THEN 'BAD_TIME'
        WHEN bar_time::DATE NOT BETWEEN window_start AND expiry THEN 'OUTSIDE_WINDOW'
        WHEN list_count(numbers) < 5 THEN 'MISSING_VALUE'
        WHEN low_price <= 0 OR volume < 0
            OR open_price NOT BETWEEN low_price AND high_price
            OR close_price NOT BETWEEN low_price AND high_price THEN 'IMPOSSIBLE'
    END AS flaw
FROM timed LEFT JOIN delivery_months ON suffix = right(source_file, 3)
