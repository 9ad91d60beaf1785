-- uses: clean_bars
WITH falls AS (
    SELECT
        contract,
        bar_time AS trough_time,
        max(close_price) OVER (PARTITION BY contract ORDER BY bar_time) AS peak_close,
        (peak_close - close_price)::DECIMAL(18, 6) AS drawdown
    FROM clean_bars
),
deepest AS (
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY contract ORDER BY drawdown DESC, trough_time) = 1
)
SELECT
    contract,
    drawdown,
    min(bar_time) FILTER (close_price = peak_close) AS peak_time,
    peak_close,
    trough_time,
    min(bar_time) FILTER (bar_time > trough_time AND close_price >= peak_close) AS recovery_time
FROM deepest JOIN clean_bars USING (contract)
GROUP BY contract, drawdown, peak_close, trough_time
