-- uses: clean_bars
WITH remaining AS (
    SELECT * FROM flagged_rows
    WHERE flaw IS NULL AND strftime(loaded_at, '%Y-%m') <> '2025-03'
    QUALIFY row_number() OVER (PARTITION BY contract, bar_time ORDER BY loaded_at DESC, id DESC) = 1
)
SELECT
    contract,
    trade_date,
    arg_min(kept.open_price, bar_time) AS open_price,
    max(kept.high_price) AS high_price,
    min(kept.low_price) AS low_price,
    arg_max(kept.close_price, bar_time) AS close_price,
    sum(kept.volume)::DECIMAL(28, 6) AS volume,
    count(kept.id) AS n_bars,
    count(*) FILTER (kept.id <> former.id) AS n_restored,
    count(*) FILTER (kept.id IS NULL) AS n_deleted
FROM clean_bars former LEFT JOIN remaining kept USING (contract, trade_date, bar_time)
GROUP BY contract, trade_date
