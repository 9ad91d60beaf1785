-- uses: candidate_files, delivery_months
SELECT source_file AS contract, source_file[:-4] AS root, window_start, expiry
FROM (SELECT source_file FROM candidate_files UNION SELECT source_file FROM bronze_bars)
JOIN delivery_months ON suffix = right(source_file, 3)
WHERE regexp_full_match(source_file, '[A-Z]{2,4}[0-9]{2}')
