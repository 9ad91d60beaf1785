-- uses: clean_bars
SELECT
    contract,
    bar_time,
    (sum(volume) OVER in_day)::DECIMAL(28, 6) AS running_volume,
    sum(list_avg([high_price, low_price, close_price]) * volume::DOUBLE) OVER in_day
        / nullif(running_volume, 0) AS vwap
FROM clean_bars
WINDOW in_day AS (PARTITION BY contract, trade_date ORDER BY bar_time)
