SELECT
    source_file,
    count(*) AS n_rows,
    count(DISTINCT loaded_at) AS n_loads,
    count(DISTINCT bar_timestamp) AS n_timestamps,
    min(id) AS min_id,
    max(id) AS max_id,
    sum(close_price)::DECIMAL(28, 6) AS close_sum,
    sum(volume)::DECIMAL(28, 6) AS volume_sum
FROM bronze_bars
GROUP BY source_file
