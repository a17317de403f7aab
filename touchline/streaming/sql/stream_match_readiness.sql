WITH documents AS (
    SELECT regexp_extract(path, '\d+')::BIGINT AS match_id, landed_at AS document_at
    FROM landed_files WHERE regexp_full_match(path, 'match_info/[1-9]\d{0,17}_match\.json')
), event_files AS (
    SELECT regexp_extract(path, '\d+')::BIGINT AS match_id, landed_at AS events_at
    FROM landed_files WHERE regexp_full_match(path, 'dynamic_events/[1-9]\d{0,17}_dynamic_events\.csv')
)
SELECT match_id, document_at, events_at, document_at IS NOT NULL AND events_at IS NOT NULL AS ready,
    CASE WHEN ready THEN greatest(document_at, events_at) END AS ready_at,
    abs(epoch_us(events_at) - epoch_us(document_at)) // 1000000 AS wait_seconds
FROM documents FULL JOIN event_files USING (match_id)
