WITH headers AS (
    SELECT path, split_part(path, '/', 1) AS file_type,
        coalesce([name FOR name, place IN fields IF list_position(fields, name) = place], []) AS header
    FROM provider_files LEFT JOIN (SELECT path, fields FROM csv_lines WHERE is_header) USING (path)
    WHERE regexp_full_match(path, '(dynamic_events|phases_of_play)/[^/]*\.csv')
), commonest AS (
    SELECT file_type, header AS usual
    FROM headers
    WHERE len(header) > 0
    GROUP BY file_type, header
    QUALIFY row_number() OVER (PARTITION BY file_type ORDER BY count(*) DESC, min(path)) = 1
), compared AS (
    SELECT path, file_type, header, coalesce(usual, []) AS usual FROM headers LEFT JOIN commonest USING (file_type)
)
SELECT path, file_type, len(header) AS column_count,
    len([name FOR name IN header IF NOT list_contains(usual, name)]) AS added_columns,
    len([name FOR name IN usual IF NOT list_contains(header, name)]) AS missing_columns,
    [name FOR name IN header IF list_contains(usual, name)]
        <> [name FOR name IN usual IF list_contains(header, name)] AS reordered
FROM compared
