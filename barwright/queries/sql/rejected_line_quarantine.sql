-- uses: file_admission
SELECT
    folder,
    source_file,
    line_no,
    status,
    raw_line,
    (status = 'ENCODING' AND fault = 'ENCODING'
        OR status = 'ENDPOINT_TIMESTAMP' AND line_no IN (1, n_lines) AND bar_date IS NULL
        OR status = 'DATE_RANGE' AND line_no = 1 AND bar_date < window_start
        OR status = 'DATE_RANGE' AND line_no = n_lines AND bar_date > expiry
        OR status = 'BAD_ROW' AND fault IS NOT NULL) IS TRUE AS offending
FROM candidate_files
JOIN landing_lines USING (file_id)
JOIN bar_table_load USING (folder, source_file, line_no)
JOIN bar_date_column USING (folder, source_file, line_no)
JOIN file_admission USING (folder, source_file)
JOIN date_range_check USING (folder, source_file)
WHERE status <> 'LOADED'
