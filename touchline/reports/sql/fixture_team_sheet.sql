SELECT row_number() OVER (ORDER BY match_date, fixture, team_name, match_id, team_id) AS position,
    match_id, team_id, fixture, team_name,
    off_ball_runs, passing_options, dangerous_options, on_ball_engagements, counter_press_engagements
FROM team_match_summary
