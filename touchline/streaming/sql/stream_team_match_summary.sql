SELECT * EXCLUDE (team_match_id, match_date, fixture, team_minutes_tip, team_minutes_otip)
FROM team_match_summary
JOIN (
    SELECT match_id, team_id, max(landed_at) AS last_landed_at
    FROM dynamic_events
    WHERE event_type IN ('off_ball_run', 'passing_option', 'on_ball_engagement')
    GROUP BY ALL
) USING (match_id, team_id)
