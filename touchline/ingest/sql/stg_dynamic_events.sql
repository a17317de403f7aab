SELECT
    max(whole) FILTER (WHERE name = 'match_id') AS match_id,
    max(text) FILTER (WHERE name = 'event_id') AS event_id,
    max(text) FILTER (WHERE name = 'event_type') AS event_type,
    max(text) FILTER (WHERE name = 'event_subtype') AS event_subtype,
    max(whole) FILTER (WHERE name = 'period') AS period,
    max(whole) FILTER (WHERE name = 'minute_start') AS minute_start,
    max(whole) FILTER (WHERE name = 'frame_start') AS frame_start,
    max(number) FILTER (WHERE name = 'duration') AS duration,
    max(whole) FILTER (WHERE name = 'player_id') AS player_id,
    max(text) FILTER (WHERE name = 'player_name') AS player_name,
    max(text) FILTER (WHERE name = 'player_position') AS player_position,
    max(whole) FILTER (WHERE name = 'team_id') AS team_id,
    max(text) FILTER (WHERE name = 'team_shortname') AS team_shortname,
    max(whole) FILTER (WHERE name = 'player_in_possession_id') AS player_in_possession_id,
    max(text) FILTER (WHERE name = 'player_in_possession_name') AS player_in_possession_name,
    max(number) FILTER (WHERE name = 'x_start') AS x_start,
    max(number) FILTER (WHERE name = 'y_start') AS y_start,
    max(number) FILTER (WHERE name = 'x_end') AS x_end,
    max(number) FILTER (WHERE name = 'y_end') AS y_end,
    max(text) FILTER (WHERE name = 'third_start') AS third_start,
    max(text) FILTER (WHERE name = 'third_end') AS third_end,
    max(number) FILTER (WHERE name = 'distance_covered') AS distance_covered,
    max(number) FILTER (WHERE name = 'speed_avg') AS speed_avg,
    max(number) FILTER (WHERE name = 'interplayer_distance_min') AS interplayer_distance_min,
    max(number) FILTER (WHERE name = 'xthreat') AS xthreat,
    max(number) FILTER (WHERE name = 'xshot') AS xshot,
    max(number) FILTER (WHERE name = 'xloss') AS xloss,
    max(text) FILTER (WHERE name = 'end_type') AS end_type,
    max(flag) FILTER (WHERE name = 'dangerous') AS dangerous,
    max(flag) FILTER (WHERE name = 'targeted') AS targeted,
    max(flag) FILTER (WHERE name = 'received') AS received,
    max(flag) FILTER (WHERE name = 'intended_run_behind') AS intended_run_behind,
    max(flag) FILTER (WHERE name = 'break_defensive_line') AS break_defensive_line,
    max(flag) FILTER (WHERE name = 'lead_to_shot') AS lead_to_shot,
    max(flag) FILTER (WHERE name = 'lead_to_goal') AS lead_to_goal,
    max(flag) FILTER (WHERE name = 'difficult_pass_target') AS difficult_pass_target,
    max(flag) FILTER (WHERE name = 'received_in_space') AS received_in_space,
    max(flag) FILTER (WHERE name = 'first_line_break') AS first_line_break,
    max(flag) FILTER (WHERE name = 'last_line_break') AS last_line_break,
    max(flag) FILTER (WHERE name = 'beaten_by_possession') AS beaten_by_possession,
    max(flag) FILTER (WHERE name = 'beaten_by_movement') AS beaten_by_movement,
    max(flag) FILTER (WHERE name = 'stop_possession_danger') AS stop_possession_danger,
    max(flag) FILTER (WHERE name = 'reduce_possession_danger') AS reduce_possession_danger,
    max(flag) FILTER (WHERE name = 'force_backward') AS force_backward,
    max(flag) FILTER (WHERE name = 'pressing_chain') AS pressing_chain,
    path AS _source_file
FROM csv_lines LEFT JOIN csv_cells USING (path, file_type, line_number)
WHERE file_type = 'dynamic_events' AND NOT is_header
GROUP BY path, line_number
