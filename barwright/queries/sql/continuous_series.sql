-- uses: roll_schedule
WITH adjustments AS (
    SELECT own.contract, coalesce(sum(later.roll_gap), 0)::DECIMAL(28, 6) AS adjustment
    FROM roll_schedule own
    JOIN roll_schedule later ON later.root = own.root AND later.expiry >= own.expiry
    GROUP BY own.contract
)
SELECT
    root,
    bar_time,
    contract,
    (open_price + adjustment)::DECIMAL(28, 6) AS open_price,
    (high_price + adjustment)::DECIMAL(28, 6) AS high_price,
    (low_price + adjustment)::DECIMAL(28, 6) AS low_price,
    (close_price + adjustment)::DECIMAL(28, 6) AS close_price,
    volume,
    adjustment
FROM front_bars JOIN adjustments USING (contract)
