SELECT match_id,
    row_number() OVER (
        PARTITION BY match_id
        ORDER BY team_name, minutes_played DESC, player_id, player_name, position_acronym, minutes_tip,
            off_ball_runs, passing_options, on_ball_engagements
    ) AS position,
    player_id, player_name, team_name, position_acronym, minutes_played, minutes_tip,
    off_ball_runs, passing_options, on_ball_engagements
FROM player_match_metrics
QUALIFY position <= 12
