SELECT event_key AS run_id, event_id, match_id, period, minute_start, duration_seconds,
    player_id, player_name, team_id, team_name, position_acronym, event_subtype AS run_type,
    x_start, y_start, x_end, y_end, third_start, third_end, distance_covered_m, speed_avg_kmh,
    is_dangerous, was_targeted, was_received, is_run_in_behind, breaks_defensive_line,
    xthreat, led_to_shot, led_to_goal
FROM renamed_events
WHERE event_type = 'off_ball_run'
