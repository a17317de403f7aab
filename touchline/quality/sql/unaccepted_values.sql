-- Every row whose category is not one that the provider documents.
SELECT 'stg_dynamic_events' AS model, 'event_type' AS column_name, event_type AS value, match_id
FROM dynamic_events
WHERE value NOT IN ('off_ball_run', 'passing_option', 'on_ball_engagement', 'player_possession')
UNION ALL
SELECT 'int_off_ball_runs', 'run_type', run_type, match_id
FROM int_off_ball_runs
WHERE run_type NOT IN ('behind', 'coming_short', 'cross_receiver', 'dropping_off', 'overlap',
    'pulling_half_space', 'pulling_wide', 'run_ahead_of_the_ball', 'support', 'underlap')
UNION ALL
SELECT 'int_on_ball_engagements', 'engagement_type', engagement_type, match_id
FROM int_on_ball_engagements
WHERE engagement_type NOT IN ('pressing', 'pressure', 'counter_press', 'recovery_press', 'other')
UNION ALL
SELECT 'int_player_matches', 'position_group', position_group, match_id
FROM int_player_matches
WHERE position_group NOT IN ('Center Forward', 'Central Defender', 'Full Back', 'Midfield', 'Wide Attacker', 'Other')
UNION ALL
SELECT 'int_phases_of_play', 'in_possession_phase', in_possession_phase, match_id
FROM int_phases_of_play
WHERE in_possession_phase NOT IN
    ('build_up', 'create', 'finish', 'direct', 'chaotic', 'set_play', 'transition', 'quick_break')
