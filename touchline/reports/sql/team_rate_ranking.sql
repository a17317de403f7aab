SELECT row_number() OVER (ORDER BY off_ball_runs_per_30_tip DESC, team_name, team_id) AS position,
    team_id, team_name, matches_in_sample, off_ball_runs_per_30_tip, engagements_per_30_otip
FROM team_season_summary
