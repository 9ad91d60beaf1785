-- uses: source_file_tag
WITH cut AS (
    SELECT *, [
        replace(regexp_replace(nullif(field, ''), '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"')
        FOR field IN regexp_extract_all(line || ';', '((?:[^;"]|"[^"]*")*);', 1)
    ] AS fields
    FROM source_file_tag
),
typed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(field) AS DECIMAL(18, 6))
        END
        FOR field IN fields[2:]
    ] AS numbers
    FROM cut
),
judged AS (
    SELECT *, CASE
        WHEN line IS NULL THEN 'ENCODING'
        WHEN len(string_split(line, '"')) % 2 = 0 OR len(fields) <> 6 THEN 'FIELDS'
        WHEN fields[1] IS NULL THEN 'NO_TIMESTAMP'
        WHEN list_count(numbers) < list_count(fields[2:]) THEN 'NUMBER'
    END AS fault
    FROM typed
)
SELECT
    folder,
    source_file,
    line_no,
    if(fault IS NULL, fields[1], NULL) AS bar_timestamp,
    if(fault IS NULL, numbers[1], NULL) AS open_price,
    if(fault IS NULL, numbers[2], NULL) AS high_price,
    if(fault IS NULL, numbers[3], NULL) AS low_price,
    if(fault IS NULL, numbers[4], NULL) AS close_price,
    if(fault IS NULL, numbers[5], NULL) AS volume,
    fault
FROM judged
