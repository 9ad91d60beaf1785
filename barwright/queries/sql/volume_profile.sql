-- uses: clean_bars
WITH levels AS (
    SELECT
        contract,
        trade_date,
        close_price,
        sum(volume) AS traded,
        sum(sum(volume)) OVER (PARTITION BY contract, trade_date ORDER BY close_price) AS below,
        sum(sum(volume)) OVER (PARTITION BY contract, trade_date) AS total
    FROM clean_bars
    GROUP BY contract, trade_date, close_price
)
SELECT
    contract,
    trade_date,
    count(*) AS n_levels,
    first(close_price ORDER BY traded DESC, close_price) AS peak_price,
    max(traded)::DECIMAL(28, 6) AS peak_volume,
    min(close_price) FILTER (20 * below >= 3 * total) AS band_low,
    min(close_price) FILTER (20 * below >= 17 * total) AS band_high
FROM levels
WHERE total > 0
GROUP BY contract, trade_date
