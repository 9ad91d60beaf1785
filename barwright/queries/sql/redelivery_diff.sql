-- uses: bronze_append
WITH delivered AS (
    SELECT *, [open_price, high_price, low_price, close_price, volume]::VARCHAR AS numbers
    FROM bronze_append
    QUALIFY line_no = max(line_no) OVER (PARTITION BY folder, source_file, bar_timestamp)
),
known AS (
    SELECT *, [open_price, high_price, low_price, close_price, volume]::VARCHAR AS numbers
    FROM bronze_bars
    QUALIFY row_number() OVER (
        PARTITION BY source_file, bar_timestamp ORDER BY loaded_at DESC, id DESC) = 1
)
SELECT
    folder,
    source_file,
    count(*) FILTER (known.id IS NULL) AS n_new,
    count(*) FILTER (known.numbers = delivered.numbers) AS n_same,
    count(*) FILTER (known.numbers <> delivered.numbers) AS n_changed
FROM delivered LEFT JOIN known USING (source_file, bar_timestamp)
GROUP BY folder, source_file
