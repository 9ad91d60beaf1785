-- The landing entries that a load attempts.
SELECT *, file_name[:-5] AS source_file
FROM landing_files
WHERE NOT is_folder AND ends_with(file_name, '.txt')
