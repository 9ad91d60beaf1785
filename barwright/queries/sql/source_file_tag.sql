-- uses: candidate_files
SELECT
    folder,
    source_file,
    line_no,
    regexp_replace(try(decode(raw_line)), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS line
FROM candidate_files JOIN landing_lines USING (file_id)
