SELECT format('{}-{}', match_id, index) AS phase_id, index AS phase_index,
    * EXCLUDE (index, frame_start, frame_end, filename, landed_at) RENAME (
        duration AS duration_seconds,
        team_in_possession_shortname AS team_in_possession_name,
        team_in_possession_phase_type AS in_possession_phase,
        team_out_of_possession_phase_type AS out_of_possession_phase,
        team_possession_loss_in_phase AS lost_possession,
        team_possession_lead_to_shot AS led_to_shot,
        team_possession_lead_to_goal AS led_to_goal
    )
FROM phases_of_play
