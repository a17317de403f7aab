WITH mentions AS (
    SELECT file_type, name, count(DISTINCT path) AS files
    FROM (SELECT path, file_type, unnest(fields) AS name FROM csv_lines WHERE is_header)
    GROUP BY ALL
)
SELECT file_type, name AS column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(whole) THEN 'bigint'
        WHEN count(number) THEN 'double'
        WHEN count(flag) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    files, count(text) AS filled_values
FROM mentions LEFT JOIN csv_cells USING (file_type, name)
GROUP BY file_type, name, files
