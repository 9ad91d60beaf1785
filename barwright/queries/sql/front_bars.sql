-- uses: clean_bars
-- The bars of the contract that expires next for its root.
FROM clean_bars b
WHERE NOT EXISTS (
    FROM (SELECT DISTINCT root, expiry FROM clean_bars) other
    WHERE other.root = b.root AND other.expiry >= b.trade_date AND other.expiry < b.expiry
)
