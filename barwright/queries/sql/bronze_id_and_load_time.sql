-- uses: bronze_append
SELECT
    folder,
    source_file,
    line_no,
    (SELECT coalesce(max(id), 0) FROM bronze_bars)
        + row_number() OVER (ORDER BY folder, source_file, line_no) AS id,
    (SELECT max(arrived_at) FROM candidate_files) AS loaded_at
FROM bronze_append
