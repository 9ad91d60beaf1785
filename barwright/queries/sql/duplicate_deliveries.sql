-- uses: candidate_files
WITH contents AS (
    SELECT file_id, list(raw_line ORDER BY line_no) AS content FROM landing_lines GROUP BY file_id
)
SELECT
    folder,
    file_name,
    first_value(folder) OVER by_arrival AS original_folder,
    first_value(file_name) OVER by_arrival AS original_name,
    count(*) OVER (PARTITION BY content) AS n_copies,
    len(content) AS n_lines
FROM candidate_files JOIN contents USING (file_id)
WINDOW by_arrival AS (PARTITION BY content ORDER BY arrived_at, folder, file_name)
QUALIFY n_copies > 1
