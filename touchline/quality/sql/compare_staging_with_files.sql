WITH loaded AS (
    SELECT * EXCLUDE (filename, landed_at), filename AS _source_file FROM dynamic_events
), both_sides AS (
    SELECT _source_file AS path, match_id, event_id, true AS staged, to_json(loaded)::VARCHAR AS fields FROM loaded
    UNION ALL
    SELECT _source_file, match_id, event_id, false, to_json(parsed)::VARCHAR FROM stg_dynamic_events parsed
), events AS (
    SELECT path, match_id, event_id,
        coalesce(list(fields ORDER BY fields) FILTER (staged), []) AS ours,
        coalesce(list(fields ORDER BY fields) FILTER (NOT staged), []) AS theirs
    FROM both_sides
    WHERE regexp_full_match(path, 'dynamic_events/[^/]*\.csv')
        AND path IN (SELECT path FROM provider_files INTERSECT SELECT filename FROM dynamic_events)
    GROUP BY ALL
)
SELECT path, match_id, event_id,
    CASE
        WHEN len(theirs) = 0 THEN 'only_staged'
        WHEN len(ours) = 0 THEN 'only_in_file'
        WHEN len(ours) + len(theirs) = 2 THEN 'changed'
        ELSE 'repeated'
    END AS difference,
    len(ours) AS staged_rows, len(theirs) AS file_rows,
    if(difference = 'changed', array_to_string(list_sort([
        name FOR name IN json_keys(ours[1])
        IF json_extract_string(ours[1], name) IS DISTINCT FROM json_extract_string(theirs[1], name)
    ]), ','), NULL) AS changed_columns
FROM events
WHERE ours <> theirs
