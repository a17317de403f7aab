WITH verdicts AS (
    SELECT 'received_within_made' AS rule, match_id, runs_received > off_ball_runs AS broken FROM player_match_metrics
    UNION ALL SELECT 'clocks_within_minutes', match_id,
        minutes_tip::DECIMAL(28, 10) + minutes_otip::DECIMAL(28, 10) > minutes_played::DECIMAL(28, 10)
        FROM int_player_matches
    UNION ALL SELECT 'run_speed', match_id, speed_avg_kmh < 15 FROM int_off_ball_runs
    UNION ALL SELECT 'run_duration', match_id, duration_seconds < 0.7 FROM int_off_ball_runs
    UNION ALL SELECT 'received_was_targeted', match_id, was_received AND NOT was_targeted FROM int_off_ball_runs
)
SELECT rule, model, count(verdicts.rule) AS checked_rows, count(*) FILTER (WHERE broken) AS violations,
    count(DISTINCT match_id) FILTER (WHERE broken) AS matches
FROM (VALUES
    ('received_within_made', 'player_match_metrics'),
    ('clocks_within_minutes', 'int_player_matches'),
    ('run_speed', 'int_off_ball_runs'),
    ('run_duration', 'int_off_ball_runs'),
    ('received_was_targeted', 'int_off_ball_runs')
) AS rules(rule, model)
LEFT JOIN verdicts USING (rule)
GROUP BY ALL
