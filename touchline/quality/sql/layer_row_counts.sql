SELECT 'staging' AS layer, 'stg_matches' AS model, count(*) AS row_count FROM stg_matches
UNION ALL SELECT 'staging', 'stg_match_players', count(*) FROM stg_match_players
UNION ALL SELECT 'staging', 'stg_dynamic_events', count(*) FROM dynamic_events
UNION ALL SELECT 'staging', 'stg_phases_of_play', count(*) FROM phases_of_play
UNION ALL SELECT 'intermediate', 'int_player_matches', count(*) FROM int_player_matches
UNION ALL SELECT 'intermediate', 'int_off_ball_runs', count(*) FROM int_off_ball_runs
UNION ALL SELECT 'intermediate', 'int_passing_options', count(*) FROM int_passing_options
UNION ALL SELECT 'intermediate', 'int_on_ball_engagements', count(*) FROM int_on_ball_engagements
UNION ALL SELECT 'intermediate', 'int_player_possessions', count(*) FROM int_player_possessions
UNION ALL SELECT 'intermediate', 'int_phases_of_play', count(*) FROM int_phases_of_play
UNION ALL SELECT 'marts', 'player_match_metrics', count(*) FROM player_match_metrics
UNION ALL SELECT 'marts', 'team_match_summary', count(*) FROM team_match_summary
UNION ALL SELECT 'marts', 'team_season_summary', count(*) FROM team_season_summary
UNION ALL SELECT 'marts', 'team_phase_summary', count(*) FROM team_phase_summary
UNION ALL SELECT 'marts', 'player_possession_summary', count(*) FROM player_possession_summary
