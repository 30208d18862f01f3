-- Each lake file with its table and its records, header first, as lists of fields.
WITH named AS (
    SELECT *, regexp_replace(string_split(file_path, '/')[-1], '\.[^.]*$', '') AS file_stem
    FROM lake_files
),
split AS (
    SELECT *, [
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)
        ]
        FOR record IN regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')
    ] AS records
    FROM named
)
SELECT file_path, modified_at, file_stem, records, records[1] AS header,
    if(file_path LIKE '%/%', split_part(file_path, '/', 1), file_stem) AS table_name,
    strlen(content) AS size_bytes
FROM split
