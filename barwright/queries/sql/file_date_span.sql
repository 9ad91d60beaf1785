-- uses: bar_date_column
SELECT
    folder,
    source_file,
    count(line_no) AS n_lines,
    CASE WHEN n_lines > 1 THEN first(bar_date ORDER BY line_no) END AS first_date,
    CASE WHEN n_lines > 1 THEN last(bar_date ORDER BY line_no) END AS last_date
FROM candidate_files LEFT JOIN bar_date_column USING (folder, source_file)
GROUP BY folder, source_file
