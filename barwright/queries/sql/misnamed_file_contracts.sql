-- uses: file_admission
WITH dated AS (
    SELECT folder, source_file, bar_date
    FROM bar_date_column JOIN file_admission USING (folder, source_file)
    WHERE status = 'DATE_RANGE' AND bar_date IS NOT NULL
),
best AS (
    SELECT folder, source_file, root || suffix AS suggested_contract, count(*) AS n_inside
    FROM dated
    JOIN listings ON root = source_file[:-4]
    JOIN delivery_months USING (month_code)
    WHERE bar_date BETWEEN window_start AND expiry
    GROUP BY folder, source_file, root, suffix, expiry
    QUALIFY row_number() OVER (PARTITION BY folder, source_file ORDER BY count(*) DESC, expiry) = 1
)
SELECT folder, source_file, suggested_contract, n_dated, coalesce(n_inside, 0) AS n_inside
FROM (SELECT folder, source_file, count(*) AS n_dated FROM dated GROUP BY ALL)
LEFT JOIN best USING (folder, source_file)
