-- uses: clean_bars
SELECT
    contract,
    trade_date,
    lag(bar_time) OVER in_day AS gap_start,
    bar_time AS gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds,
    (open_price - lag(close_price) OVER in_day)::DECIMAL(18, 6) AS price_jump
FROM clean_bars
WINDOW in_day AS (PARTITION BY contract, trade_date ORDER BY bar_time)
QUALIFY gap_seconds > 300
