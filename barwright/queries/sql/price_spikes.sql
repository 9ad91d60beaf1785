-- uses: clean_bars
WITH framed AS (
    SELECT contract, bar_time, close_price, list(close_price) OVER (
        PARTITION BY contract ORDER BY bar_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS closes
    FROM clean_bars
)
SELECT contract, bar_time, close_price, list_sort(closes)[6] AS median_close
FROM framed
WHERE len(closes) = 11 AND abs(close_price - median_close)::DECIMAL(28, 6) * 50 > median_close
