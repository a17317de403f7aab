SELECT
    max(whole) FILTER (WHERE name = 'match_id') AS match_id,
    max(whole) FILTER (WHERE name = 'index') AS index,
    max(whole) FILTER (WHERE name = 'period') AS period,
    max(whole) FILTER (WHERE name = 'minute_start') AS minute_start,
    max(whole) FILTER (WHERE name = 'frame_start') AS frame_start,
    max(whole) FILTER (WHERE name = 'frame_end') AS frame_end,
    max(number) FILTER (WHERE name = 'duration') AS duration,
    max(whole) FILTER (WHERE name = 'team_in_possession_id') AS team_in_possession_id,
    max(text) FILTER (WHERE name = 'team_in_possession_shortname') AS team_in_possession_shortname,
    max(text) FILTER (WHERE name = 'team_in_possession_phase_type') AS team_in_possession_phase_type,
    max(text) FILTER (WHERE name = 'team_out_of_possession_phase_type') AS team_out_of_possession_phase_type,
    max(text) FILTER (WHERE name = 'third_start') AS third_start,
    max(text) FILTER (WHERE name = 'third_end') AS third_end,
    max(flag) FILTER (WHERE name = 'team_possession_loss_in_phase') AS team_possession_loss_in_phase,
    max(flag) FILTER (WHERE name = 'team_possession_lead_to_shot') AS team_possession_lead_to_shot,
    max(flag) FILTER (WHERE name = 'team_possession_lead_to_goal') AS team_possession_lead_to_goal,
    path AS _source_file
FROM csv_lines LEFT JOIN csv_cells USING (path, file_type, line_number)
WHERE file_type = 'phases_of_play' AND NOT is_header
GROUP BY path, line_number
