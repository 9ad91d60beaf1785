-- uses: clean_bars
WITH full_frames AS (
    SELECT
        contract,
        bar_time,
        avg(close_price) OVER frame AS mean_close,
        mean_close + 2 * stddev_pop(close_price) OVER frame AS upper_band,
        mean_close - 2 * stddev_pop(close_price) OVER frame AS lower_band,
        max(high_price) OVER frame AS channel_high,
        min(low_price) OVER frame AS channel_low
    FROM clean_bars
    WINDOW frame AS (PARTITION BY contract ORDER BY bar_time ROWS 19 PRECEDING)
    QUALIFY count(*) OVER frame = 20
)
FROM (SELECT contract, bar_time FROM clean_bars) LEFT JOIN full_frames USING (contract, bar_time)
