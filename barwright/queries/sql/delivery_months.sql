-- The window of every month letter and two-digit year, found by counting Fridays.
WITH third_fridays AS (
    SELECT day::DATE AS expiry, lag(day::DATE, 3) OVER (ORDER BY day) + 1 AS window_start
    FROM generate_series(DATE '1999-01-01', DATE '2099-12-31', INTERVAL 1 DAY) AS days (day)
    WHERE isodow(day) = 5 AND day(day) BETWEEN 15 AND 21
)
SELECT
    'FGHJKMNQUVXZ'[month(expiry)] AS month_code,
    month_code || strftime(expiry, '%y') AS suffix,
    window_start,
    expiry
FROM third_fridays
WHERE year(expiry) >= 2000
