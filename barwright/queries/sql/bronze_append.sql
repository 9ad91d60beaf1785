-- uses: file_admission
SELECT b.* EXCLUDE (fault)
FROM bar_table_load b JOIN file_admission USING (folder, source_file)
WHERE status = 'LOADED'
