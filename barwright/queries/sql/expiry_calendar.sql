-- uses: contract_windows
WITH spans AS (
    SELECT root, min(expiry) AS earliest, max(expiry) AS latest
    FROM contract_windows
    WHERE contract IN (SELECT source_file FROM bronze_bars)
    GROUP BY root
)
SELECT root || suffix AS contract, root, expiry
FROM spans JOIN listings USING (root) JOIN delivery_months USING (month_code)
WHERE expiry BETWEEN earliest AND latest
