-- uses: contract_name_check, date_range_check, row_constraint_check
SELECT
    folder,
    source_file,
    CASE
        WHEN name_status <> 'OK' THEN name_status
        WHEN undecodable THEN 'ENCODING'
        WHEN n_lines < 2 THEN 'TOO_FEW_LINES'
        WHEN in_range IS NULL THEN 'ENDPOINT_TIMESTAMP'
        WHEN NOT in_range THEN 'DATE_RANGE'
        WHEN n_faulty > 0 THEN 'BAD_ROW'
        ELSE 'LOADED'
    END AS status,
    n_lines
FROM contract_name_check
JOIN date_range_check USING (folder, source_file)
JOIN row_constraint_check USING (folder, source_file)
LEFT JOIN (
    SELECT DISTINCT folder, source_file, true AS undecodable FROM source_file_tag WHERE line IS NULL
) USING (folder, source_file)
