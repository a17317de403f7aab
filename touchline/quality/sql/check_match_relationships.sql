SELECT model, match_id, count(*) AS orphan_rows
FROM (
    SELECT 'int_player_matches' AS model, match_id FROM int_player_matches
    UNION ALL SELECT 'int_off_ball_runs', match_id FROM int_off_ball_runs
    UNION ALL SELECT 'int_passing_options', match_id FROM int_passing_options
    UNION ALL SELECT 'int_on_ball_engagements', match_id FROM int_on_ball_engagements
    UNION ALL SELECT 'int_phases_of_play', match_id FROM int_phases_of_play
)
WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT id FROM match_info)
GROUP BY ALL
