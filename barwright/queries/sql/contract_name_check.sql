-- uses: contract_listing_lookup
SELECT
    c.*,
    CASE
        WHEN root IS NULL THEN 'NAME_FORMAT'
        WHEN NOT root_known THEN 'NAME_ROOT'
        WHEN NOT month_listed THEN 'NAME_MONTH'
        ELSE 'OK'
    END AS name_status
FROM contract_code_columns c JOIN contract_listing_lookup USING (folder, source_file)
