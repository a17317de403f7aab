SELECT event_key AS passing_option_id, event_id, match_id, period, minute_start, duration_seconds,
    player_id, player_name, team_id, team_name, position_acronym,
    player_in_possession_id, player_in_possession_name, x_start, y_start, third_start, xthreat,
    is_dangerous, is_difficult_target, was_targeted, was_received, was_received_in_space,
    breaks_first_line, breaks_last_line
FROM renamed_events
WHERE event_type = 'passing_option'
