-- A rate is worked out in integers: hundredths, rounded half up, over a clock in millionths of a minute.
WITH played AS (
    SELECT *,
        CASE WHEN minutes_tip > 0 THEN (minutes_tip * 1e6)::HUGEINT END AS tip,
        CASE WHEN minutes_otip > 0 THEN (minutes_otip * 1e6)::HUGEINT END AS otip
    FROM int_player_matches JOIN stg_matches USING (match_id)
)
SELECT player_match_id, match_id, match_date, format('{} v {}', home_team_name, away_team_name) AS fixture,
    player_id, player_name, team_name, position_acronym, position_group, minutes_played, minutes_tip, minutes_otip,
    coalesce(runs, 0) AS off_ball_runs,
    coalesce(behind, 0) AS runs_in_behind,
    coalesce(runs_dangerous, 0) AS dangerous_runs,
    coalesce(runs_found, 0) AS runs_received,
    coalesce(round(metres, 1), 0)::DOUBLE AS run_distance_m,
    round(speed, 1)::DOUBLE AS avg_run_speed_kmh,
    coalesce(passes, 0) AS passing_options,
    coalesce(passes_dangerous, 0) AS dangerous_options,
    coalesce(passes_found, 0) AS options_received,
    coalesce(line_breaks, 0) AS options_breaking_last_line,
    coalesce(round(threat, 4), 0)::DOUBLE AS option_xthreat,
    (6000000000 * off_ball_runs + tip) // (2 * tip) / 100 AS off_ball_runs_per_30_tip,
    (6000000000 * runs_in_behind + tip) // (2 * tip) / 100 AS runs_in_behind_per_30_tip,
    (6000000000 * dangerous_runs + tip) // (2 * tip) / 100 AS dangerous_runs_per_30_tip,
    (6000000000 * passing_options + tip) // (2 * tip) / 100 AS passing_options_per_30_tip,
    (6000000000 * dangerous_options + tip) // (2 * tip) / 100 AS dangerous_options_per_30_tip,
    coalesce(presses, 0) AS on_ball_engagements,
    coalesce(pressing, 0) AS pressing_engagements,
    coalesce(counter, 0) AS counter_press_engagements,
    coalesce(recovery, 0) AS recovery_press_engagements,
    coalesce(beaten, 0) AS times_beaten,
    coalesce(backward, 0) AS forced_backward_passes,
    coalesce(stopped, 0) AS danger_stopped,
    (6000000000 * on_ball_engagements + otip) // (2 * otip) / 100 AS engagements_per_30_otip,
    (6000000000 * counter_press_engagements + otip) // (2 * otip) / 100 AS counter_press_per_30_otip
FROM played LEFT JOIN (SELECT * FROM event_tallies WHERE by_player) USING (match_id, player_id)
