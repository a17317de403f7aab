-- Unrounded totals per match and player (by_player) and per match and team.
WITH typed AS (
    SELECT *, event_type = 'off_ball_run' AS run, event_type = 'passing_option' AS pass,
        event_type = 'on_ball_engagement' AS press
    FROM dynamic_events
)
SELECT grouping(player_id) = 0 AS by_player, match_id, player_id, team_id,
    count(*) FILTER (WHERE run) AS runs,
    count(*) FILTER (WHERE run AND intended_run_behind) AS behind,
    count(*) FILTER (WHERE run AND dangerous) AS runs_dangerous,
    count(*) FILTER (WHERE run AND received) AS runs_found,
    sum(distance_covered::DECIMAL(28, 10)) FILTER (WHERE run) AS metres,
    sum((speed_avg * 1e6)::BIGINT) FILTER (WHERE run) // count(speed_avg) FILTER (WHERE run) * 0.000001 AS speed,
    count(*) FILTER (WHERE pass) AS passes,
    count(*) FILTER (WHERE pass AND dangerous) AS passes_dangerous,
    count(*) FILTER (WHERE pass AND received) AS passes_found,
    count(*) FILTER (WHERE pass AND last_line_break) AS line_breaks,
    sum(xthreat::DECIMAL(28, 10)) FILTER (WHERE pass) AS threat,
    count(*) FILTER (WHERE press) AS presses,
    count(*) FILTER (WHERE press AND event_subtype = 'pressing') AS pressing,
    count(*) FILTER (WHERE press AND event_subtype = 'counter_press') AS counter,
    count(*) FILTER (WHERE press AND event_subtype = 'recovery_press') AS recovery,
    count(*) FILTER (WHERE press AND (beaten_by_possession OR beaten_by_movement)) AS beaten,
    count(*) FILTER (WHERE press AND force_backward) AS backward,
    count(*) FILTER (WHERE press AND stop_possession_danger) AS stopped
FROM typed
GROUP BY GROUPING SETS ((match_id, player_id), (match_id, team_id))
