WITH cells AS (
    SELECT 'stg_matches' AS model, match_id,
        to_json(struct_pack(match_id, match_date, home_team_name, away_team_name)) AS required FROM stg_matches
    UNION ALL SELECT 'stg_match_players', match_id, to_json(struct_pack(match_id, player_id)) FROM stg_match_players
    UNION ALL SELECT 'stg_dynamic_events', match_id,
        to_json(struct_pack(event_id, match_id, event_type, _source_file := filename)) FROM dynamic_events
    UNION ALL SELECT 'stg_phases_of_play', match_id,
        to_json(struct_pack(match_id, index, _source_file := filename)) FROM phases_of_play
    UNION ALL SELECT 'int_player_matches', match_id,
        to_json(struct_pack(player_match_id, match_id, player_id, team_name, minutes_played)) FROM int_player_matches
    UNION ALL SELECT 'int_off_ball_runs', match_id,
        to_json(struct_pack(run_id, match_id, player_id, run_type)) FROM int_off_ball_runs
    UNION ALL SELECT 'int_passing_options', match_id,
        to_json(struct_pack(passing_option_id, match_id, player_id)) FROM int_passing_options
    UNION ALL SELECT 'int_on_ball_engagements', match_id,
        to_json(struct_pack(engagement_id, match_id, engagement_type)) FROM int_on_ball_engagements
    UNION ALL SELECT 'int_phases_of_play', match_id, to_json(struct_pack(phase_id, match_id)) FROM int_phases_of_play
    UNION ALL SELECT 'player_match_metrics', match_id,
        to_json(struct_pack(player_match_id, player_name, minutes_tip, off_ball_runs)) FROM player_match_metrics
    UNION ALL SELECT 'team_match_summary', match_id,
        to_json(struct_pack(team_match_id, team_name)) FROM team_match_summary
    UNION ALL SELECT 'team_season_summary', NULL,
        to_json(struct_pack(team_id, team_name, matches_in_sample, minutes_tip)) FROM team_season_summary
)
SELECT model, column_name, match_id, count(*) AS failing_rows
FROM (SELECT *, unnest(json_keys(required)) AS column_name FROM cells)
WHERE json_type(required, '$.' || column_name) = 'NULL'
GROUP BY ALL
