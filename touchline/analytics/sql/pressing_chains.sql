WITH gaps AS (
    SELECT *, frame_start - lag(frame_start) OVER (PARTITION BY match_id, team_id, period ORDER BY frame_start) AS gap
    FROM dynamic_events
    WHERE event_type = 'on_ball_engagement' AND pressing_chain
        AND COLUMNS('^(match_id|team_id|period|frame_start)$') IS NOT NULL
), chained AS (
    SELECT *,
        count(*) FILTER (WHERE gap > 40) OVER (PARTITION BY match_id, team_id, period ORDER BY frame_start) AS chain
    FROM gaps
)
SELECT match_id, team_id, period, min(frame_start) AS first_frame, max(frame_start) AS last_frame,
    count(*) AS engagements, count(DISTINCT player_id) AS players,
    bool_or(force_backward IS TRUE) AS forced_backward, bool_or(stop_possession_danger IS TRUE) AS stopped_danger
FROM chained
GROUP BY match_id, team_id, period, chain
