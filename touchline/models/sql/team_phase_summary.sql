WITH spells AS (
    SELECT match_id, team_in_possession_id AS team_id, team_in_possession_shortname AS team_name,
        team_in_possession_phase_type AS phase, count(*) AS phases,
        round(sum(duration::DECIMAL(24, 10)) * 10)::BIGINT AS tenths,
        count(*) FILTER (WHERE team_possession_lead_to_shot) AS shots
    FROM phases_of_play
    GROUP BY ALL
)
SELECT format('{}-{}-{}', match_id, team_id, phase) AS team_phase_id, match_id, team_id, team_name,
    phase AS in_possession_phase, phases, tenths / 10 AS seconds, shots AS phases_leading_to_shot,
    round(10000 * tenths // nullif(sum(tenths) OVER (PARTITION BY match_id, team_id), 0) * 0.01, 1)::DOUBLE
        AS pct_of_possession_time
FROM spells
