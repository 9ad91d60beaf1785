-- uses: bar_table_load
SELECT
    folder,
    source_file,
    count(line_no) AS n_lines,
    count(fault) AS n_faulty,
    min(line_no) FILTER (fault IS NOT NULL) AS first_faulty_line
FROM candidate_files LEFT JOIN bar_table_load USING (folder, source_file)
GROUP BY folder, source_file
