-- uses: file_admission
WITH files AS (
    SELECT *, strftime(arrived_at, '%Y-%m') AS month
    FROM candidate_files JOIN file_admission USING (folder, source_file)
)
SELECT
    coalesce(month, 'ALL') AS arrival_month,
    coalesce(files.status, 'ALL') AS status,
    count(*) AS n_files,
    count(DISTINCT source_file) AS n_names,
    sum(n_lines)::BIGINT AS n_lines,
    coalesce(sum(file_size), 0)::BIGINT AS n_bytes
FROM files
GROUP BY CUBE (month, files.status)
HAVING count(*) > 0
