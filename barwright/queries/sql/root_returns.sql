-- uses: daily_bars
-- Each root's daily log return, from its earliest-expiring contract that has one.
WITH contract_returns AS (
    SELECT *, ln(close_price::DOUBLE / lag(close_price::DOUBLE) OVER (
        PARTITION BY contract ORDER BY trade_date)) AS change
    FROM daily_bars JOIN delivery_months ON suffix = right(contract, 3)
)
SELECT contract[:-4] AS root, trade_date, arg_min(change, expiry) AS daily_return
FROM contract_returns
WHERE change IS NOT NULL
GROUP BY root, trade_date
