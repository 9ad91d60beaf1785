-- uses: contract_code_columns
SELECT
    folder,
    source_file,
    EXISTS (FROM listings l WHERE l.root = c.root) AS root_known,
    EXISTS (FROM listings l WHERE l.root = c.root AND l.month_code = c.month_code) AS month_listed,
    contract_month
FROM contract_code_columns c
