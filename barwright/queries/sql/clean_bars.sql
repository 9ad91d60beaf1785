-- uses: flagged_rows
SELECT *, count(*) OVER (PARTITION BY contract, bar_time) AS n_seen
FROM flagged_rows
WHERE flaw IS NULL
QUALIFY row_number() OVER (PARTITION BY contract, bar_time ORDER BY loaded_at DESC, id DESC) = 1
