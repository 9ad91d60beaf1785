-- uses: clean_bars
SELECT
    contract, root, bar_time, trade_date,
    open_price, high_price, low_price, close_price, volume,
    id AS bronze_id
FROM clean_bars
