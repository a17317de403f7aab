WITH declared(model, key, required, category, needs_match, own_rule) AS (VALUES
    ('stg_matches', 'match_id', ['match_date', 'home_team_name', 'away_team_name'], NULL, false, NULL),
    ('stg_match_players', NULL, ['match_id', 'player_id'], NULL, false, NULL),
    ('stg_dynamic_events', NULL, ['event_id', 'match_id', 'event_type', '_source_file'], 'event_type', false, 'grain'),
    ('int_player_matches', 'player_match_id', ['match_id', 'player_id', 'team_name', 'minutes_played'],
        'position_group', true, NULL),
    ('int_off_ball_runs', 'run_id', ['match_id', 'player_id', 'run_type'], 'run_type', true, NULL),
    ('int_passing_options', 'passing_option_id', ['match_id', 'player_id'], NULL, true, NULL),
    ('int_on_ball_engagements', 'engagement_id', ['match_id', 'engagement_type'], 'engagement_type', true, NULL),
    ('player_match_metrics', 'player_match_id', ['player_name', 'minutes_tip', 'off_ball_runs'],
        NULL, false, 'received_within_made'),
    ('team_match_summary', 'team_match_id', ['team_name'], NULL, false, 'two_teams'),
    ('team_season_summary', 'team_id', ['team_name', 'matches_in_sample', 'minutes_tip'], NULL, false, NULL)
), results AS (
    SELECT model, 'not_null' AS rule, column_name, sum(failing_rows) AS n
    FROM (SELECT model, unnest(list_append(required, key)) AS column_name FROM declared)
    LEFT JOIN check_not_null USING (model, column_name) WHERE column_name IS NOT NULL GROUP BY ALL
    UNION ALL SELECT model, 'unique', key, count(n)
    FROM declared LEFT JOIN check_unique_keys USING (model) WHERE key IS NOT NULL GROUP BY ALL
    UNION ALL SELECT model, 'accepted_values', category, count(n)
    FROM declared LEFT JOIN check_accepted_values USING (model) WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL SELECT model, 'relationships', 'match_id', sum(orphan_rows)
    FROM declared LEFT JOIN check_match_relationships USING (model) WHERE needs_match GROUP BY ALL
    UNION ALL SELECT model, own_rule, NULL, CASE own_rule
        WHEN 'grain' THEN (SELECT count(*) FROM check_event_grain)
        WHEN 'two_teams' THEN (SELECT count(*) FROM check_two_teams)
        ELSE (SELECT count(*) FROM player_match_metrics WHERE runs_received > off_ball_runs)
    END FROM declared WHERE own_rule IS NOT NULL
)
SELECT model, rule, column_name, coalesce(n, 0)::BIGINT AS failures, failures = 0 AS passed FROM results
