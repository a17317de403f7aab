SELECT match_id,
    row_number() OVER (
        PARTITION BY match_id ORDER BY team_name, pct_of_possession_time DESC, in_possession_phase, team_id
    ) AS position,
    team_id, team_name, in_possession_phase, phases, pct_of_possession_time
FROM team_phase_summary
WHERE match_id IS NOT NULL
