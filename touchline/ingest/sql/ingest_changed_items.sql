SELECT match_id, CASE WHEN count(old_size_bytes) = 0 THEN 'new' ELSE 'changed' END AS reason, last_modified,
    count(old_size_bytes) FILTER (WHERE source_modified_at IS DISTINCT FROM last_modified) AS stale_files
FROM expected_files
JOIN (SELECT id AS match_id, max(last_modified) AS last_modified FROM match_index GROUP BY id) USING (match_id)
WHERE file_type <> 'phases_of_play'
GROUP BY match_id, last_modified
HAVING reason = 'new' OR stale_files > 0
