-- uses: bar_returns
SELECT
    root,
    isodow(bar_time)::INTEGER AS day_of_week,
    (hour(bar_time) * 2 + minute(bar_time) // 30)::INTEGER AS half_hour,
    count(*) AS n_bars,
    median(volume::DOUBLE) AS median_volume,
    sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY root), 0) AS volume_share,
    avg(abs(bar_return)) AS mean_abs_return
FROM bar_returns
GROUP BY root, day_of_week, half_hour
