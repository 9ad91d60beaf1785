-- uses: candidate_files
SELECT
    folder,
    source_file,
    line_no,
    CASE WHEN regexp_matches(raw_line::VARCHAR, '^\d{8} ([01]\d|2[0-3])[0-5]\d[0-5]\d(;|$)')
        AND NOT starts_with(raw_line::VARCHAR, '0000')
        THEN try_strptime(left(raw_line::VARCHAR, 8), '%Y%m%d')::DATE
    END AS bar_date
FROM candidate_files JOIN landing_lines USING (file_id)
