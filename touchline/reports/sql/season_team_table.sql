SELECT row_number() OVER (ORDER BY matches_in_sample DESC, team_name, team_id) AS position,
    team_id, team_name, matches_in_sample, minutes_tip, off_ball_runs, off_ball_runs_per_30_tip,
    passing_options, dangerous_options, on_ball_engagements, engagements_per_30_otip
FROM team_season_summary
