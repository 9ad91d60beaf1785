-- uses: clean_bars
SELECT
    r.source_file,
    count(*) AS n_rows,
    count(*) FILTER (r.flaw = 'BAD_CODE') AS n_bad_code,
    count(*) FILTER (r.flaw = 'BAD_TIME') AS n_bad_time,
    count(*) FILTER (r.flaw = 'OUTSIDE_WINDOW') AS n_outside_window,
    count(*) FILTER (r.flaw = 'MISSING_VALUE') AS n_missing_value,
    count(*) FILTER (r.flaw = 'IMPOSSIBLE') AS n_impossible,
    count(*) FILTER (r.id = c.id) AS n_clean,
    count(*) FILTER (r.flaw IS NULL AND r.id <> c.id AND r.numbers = c.numbers) AS n_repeats,
    count(*) FILTER (r.flaw IS NULL AND r.numbers <> c.numbers) AS n_conflicts
FROM flagged_rows r LEFT JOIN clean_bars c USING (contract, bar_time)
GROUP BY r.source_file
