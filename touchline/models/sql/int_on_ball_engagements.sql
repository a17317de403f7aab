SELECT event_key AS engagement_id, event_id, match_id, period, minute_start, duration_seconds,
    player_id, player_name, team_id, team_name, position_acronym, event_subtype AS engagement_type,
    player_in_possession_id, player_in_possession_name, x_start, y_start, third_start,
    distance_covered_m, speed_avg_kmh, closest_distance_m, was_beaten_by_ball, was_beaten_by_movement,
    stopped_danger, reduced_danger, forced_backward_pass, part_of_pressing_chain
FROM renamed_events
WHERE event_type = 'on_ball_engagement'
