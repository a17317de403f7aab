-- A rate is worked out in integers: hundredths, rounded half up, over a clock in tenths of a minute.
WITH squads AS (
    SELECT match_id, team_id, max(team_name) AS team_name,
        round(max(minutes_tip::DECIMAL(28, 10)) * 10)::BIGINT AS tip,
        round(max(minutes_otip::DECIMAL(28, 10)) * 10)::BIGINT AS otip
    FROM int_player_matches
    GROUP BY ALL
)
SELECT format('{}-{}', match_id, team_id) AS team_match_id, match_id, match_date,
    format('{} v {}', home_team_name, away_team_name) AS fixture,
    team_id, team_name, tip / 10 AS team_minutes_tip, otip / 10 AS team_minutes_otip,
    coalesce(runs, 0) AS off_ball_runs,
    coalesce(behind, 0) AS runs_in_behind,
    coalesce(runs_found, 0) AS runs_received,
    coalesce(round(metres, 1), 0)::DOUBLE AS run_distance_m,
    coalesce(passes, 0) AS passing_options,
    coalesce(passes_dangerous, 0) AS dangerous_options,
    coalesce(line_breaks, 0) AS options_breaking_last_line,
    coalesce(presses, 0) AS on_ball_engagements,
    coalesce(counter, 0) AS counter_press_engagements,
    coalesce(backward, 0) AS forced_backward_passes,
    if(tip > 0, (60000 * off_ball_runs + tip) // (2 * tip) / 100, NULL) AS off_ball_runs_per_30_tip,
    if(tip > 0, (60000 * dangerous_options + tip) // (2 * tip) / 100, NULL) AS dangerous_options_per_30_tip,
    if(otip > 0, (60000 * on_ball_engagements + otip) // (2 * otip) / 100, NULL) AS engagements_per_30_otip
FROM squads
JOIN stg_matches USING (match_id)
LEFT JOIN (SELECT * FROM event_tallies WHERE NOT by_player) USING (match_id, team_id)
