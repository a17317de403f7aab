SELECT count(*) AS in_index, count(*) FILTER (WHERE whole) AS complete, in_index - complete AS pending
FROM (
    SELECT 'match_info/' || id || '_match.json' IN (SELECT path FROM landed_files)
        AND 'dynamic_events/' || id || '_dynamic_events.csv' IN (SELECT path FROM landed_files) AS whole
    FROM match_index
)
