WITH frames AS (
    SELECT e.match_id, e.frame_start, team_in_possession_phase_type AS phase
    FROM (SELECT DISTINCT match_id, frame_start FROM dynamic_events) AS e
    JOIN phases_of_play AS p ON e.match_id = p.match_id AND e.frame_start >= p.frame_start AND e.frame_start < frame_end
    QUALIFY row_number() OVER (PARTITION BY e.match_id, e.frame_start ORDER BY p.frame_start DESC, phase DESC) = 1
)
SELECT team_id, frames.match_id IS NOT NULL AS in_phase, phase AS in_possession_phase,
    count(*) FILTER (WHERE event_type = 'off_ball_run') AS off_ball_runs,
    count(*) FILTER (WHERE event_type = 'passing_option') AS passing_options,
    count(*) FILTER (WHERE event_type = 'on_ball_engagement') AS on_ball_engagements
FROM dynamic_events LEFT JOIN frames USING (match_id, frame_start)
WHERE event_type IN ('off_ball_run', 'passing_option', 'on_ball_engagement')
GROUP BY ALL
