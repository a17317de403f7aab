WITH origins AS (
    SELECT filename AS path FROM match_info
    UNION ALL SELECT filename FROM dynamic_events
    UNION ALL SELECT filename FROM phases_of_play
)
SELECT path, size_bytes, coalesce(n, 0) AS staged_rows,
    CASE
        WHEN landed_at IS NULL THEN 'not_listed'
        WHEN n > 0 THEN 'loaded'
        WHEN NOT regexp_full_match(path, 'match_info/[^/]*\.json|(dynamic_events|phases_of_play)/[^/]*\.csv')
            THEN 'ignored'
        WHEN size_bytes = 0 THEN 'empty'
        ELSE 'not_loaded'
    END AS status
FROM landed_files FULL JOIN (SELECT path, count(*) AS n FROM origins GROUP BY path) USING (path)
