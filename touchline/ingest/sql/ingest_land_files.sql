SELECT path, match_id,
    CASE WHEN old_size_bytes IS NOT NULL THEN 'kept' WHEN content IS NOT NULL THEN 'landed' ELSE 'unavailable' END
        AS action,
    CASE WHEN action = 'landed' THEN strlen(content) END AS size_bytes,
    CASE WHEN action = 'landed' THEN sha256(content) END AS sha256
FROM expected_files
WHERE file_type <> 'phases_of_play'
