WITH ids AS (
    SELECT id AS match_id FROM match_info UNION SELECT match_id FROM dynamic_events WHERE match_id IS NOT NULL
), defects AS (
    SELECT 'roster' AS kind, match_id FROM stg_match_players WHERE player_id IS NULL
    UNION SELECT 'roster', match_id FROM int_player_matches GROUP BY match_id, player_id HAVING count(*) > 1
    UNION SELECT 'roster', match_id FROM int_player_matches
        WHERE team_name IS NULL OR player_name IS NULL OR minutes_tip IS NULL
    UNION SELECT if(model = 'int_player_matches', 'roster', 'events'), match_id FROM unaccepted_values
        WHERE model <> 'int_phases_of_play'
    UNION SELECT 'repeats', match_id FROM check_event_grain WHERE event_id IS NOT NULL
    UNION SELECT 'events', match_id FROM dynamic_events
        WHERE event_id IS NULL OR event_type IS NULL
            OR event_type IN ('off_ball_run', 'on_ball_engagement') AND event_subtype IS NULL
            OR event_type IN ('off_ball_run', 'passing_option') AND player_id IS NULL
), flags AS (
    SELECT match_id,
        match_date IS NULL OR home_team_name IS NULL OR away_team_name IS NULL AS bad_document,
        (SELECT count(DISTINCT team_id) FROM int_player_matches WHERE match_id = ids.match_id) <> 2
            OR EXISTS (SELECT 1 FROM defects WHERE kind = 'roster' AND match_id = ids.match_id) AS bad_roster,
        NOT EXISTS (SELECT 1 FROM dynamic_events WHERE match_id = ids.match_id) AS no_events,
        EXISTS (SELECT 1 FROM defects WHERE kind = 'repeats' AND match_id = ids.match_id) AS repeated_events,
        EXISTS (SELECT 1 FROM defects WHERE kind = 'events' AND match_id = ids.match_id) AS bad_events
    FROM ids LEFT JOIN stg_matches USING (match_id)
)
SELECT *, greatest(bad_document, bad_roster, no_events, repeated_events, bad_events) AS quarantined FROM flags
