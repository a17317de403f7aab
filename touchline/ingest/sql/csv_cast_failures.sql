SELECT path, line_number, 'bad_value' AS problem, name AS column_name, text AS raw_value
FROM csv_cells
WHERE file_type = 'dynamic_events' AND whole IS NULL AND name IN (
        'match_id', 'period', 'minute_start', 'frame_start', 'player_id', 'team_id', 'player_in_possession_id'
    ) OR file_type = 'dynamic_events' AND number IS NULL AND name IN (
        'duration', 'x_start', 'y_start', 'x_end', 'y_end', 'distance_covered', 'speed_avg',
        'interplayer_distance_min', 'xthreat', 'xshot', 'xloss'
    ) OR file_type = 'dynamic_events' AND flag IS NULL AND name IN (
        'dangerous', 'targeted', 'received', 'intended_run_behind', 'break_defensive_line', 'lead_to_shot',
        'lead_to_goal', 'difficult_pass_target', 'received_in_space', 'first_line_break', 'last_line_break',
        'beaten_by_possession', 'beaten_by_movement', 'stop_possession_danger', 'reduce_possession_danger',
        'force_backward', 'pressing_chain'
    ) OR file_type = 'phases_of_play' AND whole IS NULL AND name IN (
        'match_id', 'index', 'period', 'minute_start', 'frame_start', 'frame_end', 'team_in_possession_id'
    ) OR file_type = 'phases_of_play' AND number IS NULL AND name IN (
        'duration'
    ) OR file_type = 'phases_of_play' AND flag IS NULL AND name IN (
        'team_possession_loss_in_phase', 'team_possession_lead_to_shot', 'team_possession_lead_to_goal'
    )
UNION ALL
SELECT path, line.line_number, 'field_count', NULL, NULL
FROM csv_lines AS line JOIN csv_lines AS first_line USING (path)
WHERE first_line.is_header AND len(line.fields) <> len(first_line.fields)
