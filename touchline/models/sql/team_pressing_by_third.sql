SELECT team_id, third_start, season.team_name, minutes_otip, count(*) AS engagements,
    count(*) FILTER (WHERE engagement_type = 'counter_press') AS counter_presses,
    count(*) FILTER (WHERE was_beaten_by_ball OR was_beaten_by_movement) AS times_beaten,
    count(*) FILTER (WHERE forced_backward_pass) AS forced_backward_passes,
    avg(closest_distance_m) AS avg_closest_distance_m,
    if(otip > 0, (60000 * engagements + otip) // (2 * otip) / 100, NULL) AS engagements_per_30_otip
FROM int_on_ball_engagements
SEMI JOIN team_match_summary USING (match_id, team_id)
JOIN (SELECT *, (minutes_otip * 10)::BIGINT AS otip FROM team_season_summary) AS season USING (team_id)
GROUP BY team_id, third_start, season.team_name, minutes_otip, otip
