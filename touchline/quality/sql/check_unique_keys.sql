SELECT model, key_value, count(*) AS n
FROM (
    SELECT 'stg_matches' AS model, match_id::VARCHAR AS key_value FROM stg_matches
    UNION ALL SELECT 'int_player_matches', player_match_id FROM int_player_matches
    UNION ALL SELECT 'int_off_ball_runs', run_id FROM int_off_ball_runs
    UNION ALL SELECT 'int_passing_options', passing_option_id FROM int_passing_options
    UNION ALL SELECT 'int_on_ball_engagements', engagement_id FROM int_on_ball_engagements
    UNION ALL SELECT 'int_phases_of_play', phase_id FROM int_phases_of_play
    UNION ALL SELECT 'player_match_metrics', player_match_id FROM player_match_metrics
    UNION ALL SELECT 'team_match_summary', team_match_id FROM team_match_summary
    UNION ALL SELECT 'team_season_summary', team_id::VARCHAR FROM team_season_summary
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING n > 1
