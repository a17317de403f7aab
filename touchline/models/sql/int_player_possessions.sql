SELECT event_key AS possession_id, event_id, match_id, period, minute_start, duration_seconds,
    player_id, player_name, team_id, team_name, position_acronym, xshot, xloss, end_type
FROM renamed_events
WHERE event_type = 'player_possession'
