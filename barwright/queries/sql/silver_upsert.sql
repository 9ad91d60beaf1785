-- uses: clean_bars
WITH starting AS (
    SELECT contract, bar_time, last(numbers ORDER BY loaded_at, id) AS old_numbers
    FROM flagged_rows
    WHERE flaw IS NULL AND loaded_at < TIMESTAMP '2025-03-01'
    GROUP BY contract, bar_time
)
SELECT
    contract, bar_time, open_price, high_price, low_price, close_price, volume, id AS bronze_id,
    CASE
        WHEN old_numbers IS NULL THEN 'INSERTED'
        WHEN loaded_at < TIMESTAMP '2025-03-01' THEN 'KEPT'
        WHEN old_numbers = numbers THEN 'CONFIRMED'
        ELSE 'UPDATED'
    END AS change
FROM clean_bars LEFT JOIN starting USING (contract, bar_time)
