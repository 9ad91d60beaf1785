-- uses: root_returns
WITH pairs AS (
    SELECT
        a.root AS root_a,
        b.root AS root_b,
        count(*) AS n_days,
        count(DISTINCT a.daily_return) > 1 AND count(DISTINCT b.daily_return) > 1 AS both_vary,
        corr(b.daily_return, a.daily_return) AS pearson,
        regr_slope(b.daily_return, a.daily_return) AS slope
    FROM root_returns a JOIN root_returns b ON a.trade_date = b.trade_date AND a.root < b.root
    GROUP BY a.root, b.root
)
SELECT
    root_a,
    root_b,
    n_days,
    if(both_vary, pearson, NULL) AS correlation,
    if(both_vary, slope, NULL) AS beta
FROM pairs
WHERE n_days >= 20
