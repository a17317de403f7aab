WITH sums AS (
    SELECT player_id, position_group,
        sum((minutes_tip * 1e6)::BIGINT) AS tip, sum((minutes_otip * 1e6)::BIGINT) AS otip,
        sum(off_ball_runs) AS runs, sum(on_ball_engagements) AS presses
    FROM player_match_metrics
    WHERE player_id IS NOT NULL AND position_group IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT player_id, position_group, tip / 1e6 AS minutes_tip, otip / 1e6 AS minutes_otip,
        (6000000000 * runs + tip) // (2 * tip) / 100 AS off_ball_runs_per_30_tip,
        (6000000000 * presses + otip) // (2 * otip) / 100 AS engagements_per_30_otip
    FROM sums
    WHERE tip >= 45000000 AND otip > 0
)
SELECT *, count(*) OVER (PARTITION BY position_group) AS peers,
    100 * cume_dist() OVER (PARTITION BY position_group ORDER BY off_ball_runs_per_30_tip) AS run_percentile,
    100 * cume_dist() OVER (PARTITION BY position_group ORDER BY engagements_per_30_otip) AS engagement_percentile
FROM rated
