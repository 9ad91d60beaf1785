-- uses: front_bars
SELECT
    root,
    contract,
    expiry,
    min(bar_time) AS first_time,
    max(bar_time) AS last_time,
    count(*) AS n_bars,
    lead(contract) OVER by_expiry AS next_contract,
    (lead(arg_min(open_price, bar_time)) OVER by_expiry - arg_max(close_price, bar_time))
        ::DECIMAL(18, 6) AS roll_gap
FROM front_bars
GROUP BY root, contract, expiry
WINDOW by_expiry AS (PARTITION BY root ORDER BY expiry)
