-- uses: clean_bars
SELECT *, ln(close_price::DOUBLE / lag(close_price::DOUBLE) OVER (
    PARTITION BY contract, trade_date ORDER BY bar_time)) AS bar_return
FROM clean_bars
