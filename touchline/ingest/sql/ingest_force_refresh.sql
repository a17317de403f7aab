SELECT path, match_id,
    CASE
        WHEN old_size_bytes IS NOT NULL AND content IS NOT NULL THEN 'replaced'
        WHEN content IS NOT NULL THEN 'landed'
        WHEN old_size_bytes IS NOT NULL THEN 'kept'
        ELSE 'unavailable'
    END AS action,
    old_size_bytes, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM expected_files
WHERE file_type <> 'phases_of_play'
