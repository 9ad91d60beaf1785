-- uses: clean_bars
WITH placed AS (
    SELECT *,
        timezone('America/Chicago', timezone('UTC', bar_time)) AS local_time,
        local_time::DATE AS session_date,
        isodow(local_time) <= 5
            AND local_time::TIME >= TIME '08:30:00' AND local_time::TIME < TIME '15:00:00'
            AS is_regular
    FROM clean_bars
), sessions AS (
    SELECT contract, session_date,
        min(bar_time) AS begins,
        arg_min(open_price, bar_time) AS first_open,
        arg_max(close_price, bar_time) AS last_close,
        lag(last_close) OVER (PARTITION BY contract ORDER BY session_date) AS close_before
    FROM placed
    WHERE is_regular
    GROUP BY contract, session_date
), nights AS (
    SELECT s.contract, s.session_date, max(high_price) AS high, min(low_price) AS low
    FROM (FROM placed WHERE NOT is_regular) b
    ASOF JOIN sessions s ON b.contract = s.contract AND b.bar_time < s.begins
    GROUP BY ALL
), fills AS (
    SELECT contract, session_date, min(local_time) AS filled_at
    FROM placed JOIN sessions USING (contract, session_date)
    WHERE is_regular AND (
        first_open > close_before AND low_price <= close_before
        OR first_open < close_before AND high_price >= close_before)
    GROUP BY ALL
)
SELECT contract, session_date, first_open AS open_price, last_close AS close_price,
    high AS overnight_high, low AS overnight_low,
    (first_open - close_before)::DECIMAL(18, 6) AS opening_gap, filled_at
FROM sessions
LEFT JOIN nights USING (contract, session_date)
LEFT JOIN fills USING (contract, session_date)
