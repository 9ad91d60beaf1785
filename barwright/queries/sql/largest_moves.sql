-- uses: clean_bars
WITH swings AS (
    SELECT *, (max(high_price) OVER frame - min(low_price) OVER frame)::DECIMAL(18, 6) AS swing
    FROM clean_bars
    WINDOW frame AS (PARTITION BY contract ORDER BY bar_time RANGE INTERVAL 1800 SECONDS PRECEDING)
),
days AS (
    FROM swings
    QUALIFY row_number() OVER (
        PARTITION BY root, trade_date ORDER BY swing DESC, bar_time, contract) = 1
)
SELECT
    root,
    (row_number() OVER (PARTITION BY root ORDER BY swing DESC, trade_date))::INTEGER AS move_rank,
    trade_date,
    contract,
    bar_time,
    swing
FROM days
QUALIFY move_rank <= 10
