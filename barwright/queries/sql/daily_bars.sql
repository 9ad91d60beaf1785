-- uses: clean_bars
SELECT
    contract,
    trade_date,
    arg_min(open_price, bar_time) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    arg_max(close_price, bar_time) AS close_price,
    sum(volume)::DECIMAL(28, 6) AS volume,
    count(*) AS n_bars
FROM clean_bars
GROUP BY contract, trade_date
