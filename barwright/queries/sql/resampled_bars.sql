-- uses: clean_bars
SELECT
    width_minutes,
    contract,
    time_bucket(to_minutes(width_minutes), bar_time, TIMESTAMP '2000-01-01') AS bucket_start,
    arg_min(open_price, bar_time) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    arg_max(close_price, bar_time) AS close_price,
    sum(volume)::DECIMAL(28, 6) AS volume,
    count(*) AS n_bars
FROM (SELECT *, unnest([5, 15, 60, 10080]) AS width_minutes FROM clean_bars)
GROUP BY width_minutes, contract, bucket_start
