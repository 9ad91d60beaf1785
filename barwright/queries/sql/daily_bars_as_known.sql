-- uses: daily_bars
WITH known_bars AS (
    FROM flagged_rows
    JOIN unnest(['2024-07-01', '2025-01-01', '2025-07-01', '2026-01-01']::DATE[]) AS c (known_on)
        ON loaded_at < known_on
    WHERE flaw IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY known_on, contract, bar_time ORDER BY loaded_at DESC, id DESC) = 1
),
known_days AS (
    SELECT
        known_on,
        contract,
        trade_date,
        arg_max(close_price, bar_time) AS close_price,
        sum(volume)::DECIMAL(28, 6) AS volume,
        count(*) AS n_bars
    FROM known_bars
    GROUP BY known_on, contract, trade_date
)
SELECT
    k.*,
    k.close_price <> d.close_price OR k.volume <> d.volume OR k.n_bars <> d.n_bars AS restated
FROM known_days k JOIN daily_bars d USING (contract, trade_date)
