WITH pooled AS (
    SELECT player_name, team_name, count(*) AS matches,
        sum((minutes_tip * 1e6)::BIGINT) AS tip, sum(off_ball_runs)::BIGINT AS runs
    FROM player_match_metrics
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY runs / tip DESC, player_name, team_name) AS position,
    player_name, team_name, matches, tip / 1e6 AS minutes_tip, runs AS off_ball_runs,
    30e6 * runs / tip AS runs_per_30_tip
FROM pooled
WHERE tip >= 45000000
QUALIFY position <= 12
