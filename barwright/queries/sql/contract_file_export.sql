-- uses: clean_bars
SELECT
    contract || '.txt' AS file_name,
    row_number() OVER (PARTITION BY contract ORDER BY bar_time) AS line_no,
    strftime(bar_time, '%Y%m%d %H%M%S;')
        || array_to_string([regexp_replace(n::VARCHAR, '\.?0*$', '') FOR n IN numbers], ';') AS line
FROM clean_bars
