-- uses: clean_bars
WITH spans AS (
    SELECT root, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS day
    FROM clean_bars
    GROUP BY root
),
expected AS (
    SELECT root || suffix AS contract, day::DATE AS trade_date
    FROM spans JOIN listings USING (root) JOIN delivery_months USING (month_code)
    WHERE isodow(day) <= 5 AND day BETWEEN window_start AND expiry
),
marked AS (
    SELECT *, count(seen) OVER (PARTITION BY contract ORDER BY trade_date) AS seen_so_far
    FROM expected
    LEFT JOIN (SELECT DISTINCT contract, trade_date, true AS seen FROM clean_bars)
        USING (contract, trade_date)
),
runs AS (
    SELECT
        contract,
        count(*) AS n_days,
        count(*) - count(seen) AS n_absent,
        min(trade_date) FILTER (seen IS NULL) AS first_absent
    FROM marked
    GROUP BY contract, seen_so_far
)
SELECT
    contract,
    sum(n_days)::INTEGER AS n_expected,
    sum(n_absent)::INTEGER AS n_missing,
    min(first_absent) AS first_missing,
    max(n_absent)::INTEGER AS longest_missing_run
FROM runs
GROUP BY contract
