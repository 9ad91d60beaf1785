-- uses: clean_bars
WITH numbered AS (
    SELECT contract, bar_time,
        row_number() OVER (PARTITION BY contract ORDER BY bar_time) AS place,
        high_price::DECIMAL(30, 9) AS high,
        low_price::DECIMAL(30, 9) AS low,
        close_price::DECIMAL(24, 6) * 1.010 AS target,
        close_price::DECIMAL(24, 6) * 0.995 AS stop
    FROM clean_bars
), exits AS (
    SELECT bought.contract, bought.place, min(later.place) AS exit_place
    FROM numbered bought JOIN numbered later ON bought.contract = later.contract
    WHERE later.place > bought.place AND (later.high >= bought.target OR later.low <= bought.stop)
    GROUP BY ALL
)
SELECT bought.contract, bought.bar_time,
    CASE
        WHEN sold.place IS NULL THEN 'OPEN'
        WHEN sold.high < bought.target THEN 'STOP'
        WHEN sold.low > bought.stop THEN 'TARGET'
        ELSE 'BOTH'
    END AS outcome,
    sold.bar_time AS exit_time,
    sold.place - bought.place AS bars_held
FROM numbered bought
LEFT JOIN exits USING (contract, place)
LEFT JOIN numbered sold ON sold.contract = bought.contract AND sold.place = exit_place
