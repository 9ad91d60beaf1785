-- uses: continuous_series
WITH signals AS (
    SELECT root, fast_bars, slow_bars, bar_time,
        coalesce(lead(open_price) OVER bars, close_price) - open_price AS move,
        if(row_number() OVER bars < slow_bars, 0, sign(
            sum(close_price) OVER (bars ROWS fast_bars - 1 PRECEDING) * slow_bars
            - sum(close_price) OVER (bars ROWS slow_bars - 1 PRECEDING) * fast_bars
        )) AS signal
    FROM continuous_series, unnest([5, 10, 20]) f (fast_bars), unnest([50, 100, 200]) s (slow_bars)
    WINDOW bars AS (PARTITION BY root, fast_bars, slow_bars ORDER BY bar_time)
), profits AS (
    SELECT *,
        lag(signal, 1, 0) OVER bars * move AS profit,
        lag(signal, 1, 0) OVER bars <> lag(signal, 2, 0) OVER bars AS is_trade
    FROM signals
    WINDOW bars AS (PARTITION BY root, fast_bars, slow_bars ORDER BY bar_time)
), totals AS (
    SELECT *, sum(profit) OVER (PARTITION BY root, fast_bars, slow_bars ORDER BY bar_time) AS so_far
    FROM profits
), peaks AS (
    SELECT *, max(so_far) OVER (PARTITION BY root, fast_bars, slow_bars ORDER BY bar_time) AS peak
    FROM totals
), rules AS (
    SELECT root, fast_bars, slow_bars,
        count(*) FILTER (is_trade) AS n_trades,
        sum(if(bar_time < '2025-07-01', profit, 0))::DECIMAL(28, 6) AS train_profit,
        sum(if(bar_time < '2025-07-01', 0, profit))::DECIMAL(28, 6) AS test_profit,
        max(greatest(peak, 0) - so_far)::DECIMAL(28, 6) AS max_drawdown
    FROM peaks
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY root ORDER BY train_profit DESC, fast_bars, slow_bars) = 1
        AS chosen
FROM rules
