-- uses: clean_bars
WITH minutes AS (
    SELECT
        contract,
        date_trunc('minute', bar_time) AS traded_minute,
        arg_max(close_price, bar_time) AS close_price,
        sum(volume) AS traded
    FROM clean_bars
    GROUP BY contract, traded_minute
),
grid AS (
    SELECT contract, unnest(
        generate_series(min(traded_minute), max(traded_minute), INTERVAL 1 MINUTE)) AS minute_start
    FROM minutes
    GROUP BY contract, traded_minute::DATE
)
SELECT
    grid.contract,
    minute_start,
    close_price,
    if(minute_start = traded_minute, traded, 0)::DECIMAL(28, 6) AS volume,
    minute_start <> traded_minute AS is_filled
FROM grid ASOF JOIN minutes ON grid.contract = minutes.contract AND minute_start >= traded_minute
