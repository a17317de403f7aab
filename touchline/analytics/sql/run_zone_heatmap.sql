-- A zone is the number of inner borders that a run ends on or beyond.
WITH runs AS (
    SELECT team_id, received, xthreat,
        len([k FOR k IN range(-2, 3) IF 6 * x_end::DECIMAL(18, 6) >= k * pitch_length::DECIMAL(18, 6)]) AS zone_x,
        len([k FOR k IN range(-1, 2) IF 4 * y_end::DECIMAL(18, 6) >= k * pitch_width::DECIMAL(18, 6)]) AS zone_y
    FROM dynamic_events JOIN match_info ON match_id = id
    WHERE event_type = 'off_ball_run' AND team_id IS NOT NULL AND x_end IS NOT NULL AND y_end IS NOT NULL
        AND pitch_length > 0 AND pitch_width > 0
)
SELECT team_id, zone_x, zone_y, count(*) AS runs, count(*) FILTER (WHERE received) AS runs_received,
    coalesce(fsum(xthreat), 0) AS xthreat,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY team_id) AS pct_of_team_runs
FROM runs
GROUP BY team_id, zone_x, zone_y
