SELECT match_id,
    row_number() OVER (
        PARTITION BY match_id
        ORDER BY off_ball_runs_per_30_tip DESC, player_id, player_name, position_acronym, minutes_tip,
            off_ball_runs, minutes_otip, on_ball_engagements, engagements_per_30_otip
    ) AS position,
    player_id, player_name, position_acronym, minutes_tip, off_ball_runs, off_ball_runs_per_30_tip,
    minutes_otip, on_ball_engagements, engagements_per_30_otip
FROM player_match_metrics
WHERE minutes_played > 45
QUALIFY position <= 12
