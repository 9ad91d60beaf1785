-- uses: bar_returns
SELECT
    contract,
    trade_date,
    count(bar_return) AS n_returns,
    sqrt(sum(bar_return ^ 2)) AS realized_vol,
    ln(max(high_price)::DOUBLE / min(low_price)::DOUBLE) / sqrt(4 * ln(2)) AS range_vol
FROM bar_returns
GROUP BY contract, trade_date
