-- uses: contract_windows
SELECT
    folder,
    source_file,
    root,
    contract[-3] AS month_code,
    month(expiry)::INTEGER AS contract_month,
    year(expiry)::INTEGER AS contract_year
FROM candidate_files LEFT JOIN contract_windows ON contract = source_file
