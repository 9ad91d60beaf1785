-- uses: file_admission
-- The audit records without their time and free-form detail.
SELECT
    folder,
    source_file,
    status,
    if(status = 'LOADED', 'INFO', 'ERROR') AS level,
    CASE
        WHEN status = 'LOADED' THEN 'Successfully Ingested '
        WHEN status LIKE 'NAME%' THEN 'Contract validation failed for '
        WHEN status = 'DATE_RANGE' THEN 'Date range validation failed for '
        ELSE 'Unexpected error during ingestion for '
    END || source_file || CASE status
        WHEN 'NAME_FORMAT' THEN format(': Invalid contract format: {}, use CME format', source_file)
        WHEN 'NAME_ROOT' THEN format(': Invalid contract: {}, not in VALID_MONTHS', root)
        WHEN 'NAME_MONTH' THEN format(
            ': Invalid month for {}: {}, use CME format', root, month_code)
        WHEN 'DATE_RANGE' THEN format(
            ': Invalid date range for {}: must be between {} - {}',
            source_file, window_start, expiry)
        ELSE ''
    END AS message
FROM file_admission
JOIN contract_name_check USING (folder, source_file)
JOIN date_range_check USING (folder, source_file)
