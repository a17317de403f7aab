SELECT *, match_id IN (
    SELECT id FROM match_info WHERE landed_at >= '2026-01-01'
    UNION SELECT match_id FROM dynamic_events WHERE landed_at >= '2026-01-01' AND match_id IS NOT NULL
) AS refreshed
FROM team_match_summary
