-- uses: clean_bars
WITH base AS (
    SELECT
        arg_min(contract, expiry) AS base_contract,
        bar_time AS base_time,
        arg_min(close_price, expiry) AS base_close
    FROM clean_bars
    WHERE root = 'ES'
    GROUP BY bar_time
),
others AS (SELECT contract, bar_time, close_price FROM clean_bars WHERE root <> 'ES'),
matches AS (
    SELECT contract, bar_time, base.*, close_price::DOUBLE / base_close::DOUBLE AS ratio
    FROM others ASOF JOIN base ON bar_time >= base_time
    WHERE date_diff('second', base_time, bar_time) <= 300
)
SELECT * EXCLUDE (close_price) FROM others LEFT JOIN matches USING (contract, bar_time)
