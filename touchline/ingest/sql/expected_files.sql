-- Every file that the index calls for, with its landed and offered copies.
SELECT wanted.*, landed_files.size_bytes AS old_size_bytes, source_modified_at, content
FROM (
    SELECT DISTINCT file_type || '/' || id || suffix AS path, id AS match_id, file_type
    FROM match_index, (VALUES
        ('match_info', '_match.json'),
        ('dynamic_events', '_dynamic_events.csv'),
        ('phases_of_play', '_phases_of_play.csv')
    ) AS file_types(file_type, suffix)
    WHERE id IS NOT NULL
) AS wanted
LEFT JOIN landed_files USING (path)
LEFT JOIN provider_files USING (path)
