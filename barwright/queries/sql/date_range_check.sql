-- uses: file_date_span, contract_windows
SELECT
    folder,
    source_file,
    first_date,
    last_date,
    window_start,
    expiry,
    CASE WHEN first_date IS NOT NULL AND last_date IS NOT NULL
        THEN first_date >= window_start AND last_date <= expiry
    END AS in_range
FROM file_date_span LEFT JOIN contract_windows ON contract = source_file
