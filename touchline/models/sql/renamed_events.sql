-- The stacked events with their key and the column names of the intermediate layer.
SELECT format('{}-{}', match_id, event_id) AS event_key, * RENAME (
    duration AS duration_seconds, team_shortname AS team_name, player_position AS position_acronym,
    distance_covered AS distance_covered_m, speed_avg AS speed_avg_kmh,
    interplayer_distance_min AS closest_distance_m,
    dangerous AS is_dangerous, targeted AS was_targeted, received AS was_received,
    intended_run_behind AS is_run_in_behind, break_defensive_line AS breaks_defensive_line,
    lead_to_shot AS led_to_shot, lead_to_goal AS led_to_goal,
    difficult_pass_target AS is_difficult_target, received_in_space AS was_received_in_space,
    first_line_break AS breaks_first_line, last_line_break AS breaks_last_line,
    beaten_by_possession AS was_beaten_by_ball, beaten_by_movement AS was_beaten_by_movement,
    stop_possession_danger AS stopped_danger, reduce_possession_danger AS reduced_danger,
    force_backward AS forced_backward_pass, pressing_chain AS part_of_pressing_chain
)
FROM dynamic_events
