SELECT match_id, event_id, landed_at, filename, event_type, event_subtype, player_id, team_id, frame_start,
    duration, distance_covered, speed_avg, xthreat, count(*) OVER (PARTITION BY match_id, event_id) AS versions
FROM dynamic_events
WHERE match_id IS NOT NULL AND event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY match_id, event_id
    ORDER BY landed_at DESC, filename DESC, event_type DESC, event_subtype DESC, player_id DESC, team_id DESC,
        frame_start DESC, duration DESC, distance_covered DESC, speed_avg DESC, xthreat DESC
)
