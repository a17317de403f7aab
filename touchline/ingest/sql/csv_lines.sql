-- The fields of every non-empty line of the offered CSV files.
WITH files AS (
    SELECT path, regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\r?\n') AS lines
    FROM provider_files
    WHERE regexp_full_match(path, '(dynamic_events|phases_of_play)/[^/]*\.csv')
), numbered AS (
    SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT AS line_number FROM files
)
SELECT path, split_part(path, '/', 1) AS file_type, line_number,
    line_number = min(line_number) OVER (PARTITION BY path) AS is_header,
    [
        CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field
        END
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] AS fields
FROM numbered
WHERE line <> ''
