WITH sums AS (
    SELECT player_id, season_name, max(player_name) AS player_name, count(*) AS appearances,
        sum(COLUMNS('^minutes_')::DECIMAL(18, 6))::DOUBLE,
        sum(COLUMNS('^(off_ball_runs|passing_options|dangerous_options|on_ball_engagements)$'))::BIGINT,
        sum((p.minutes_tip * 1e6)::BIGINT) AS tip, sum((p.minutes_otip * 1e6)::BIGINT) AS otip
    FROM player_match_metrics AS p JOIN stg_matches USING (match_id)
    WHERE player_id IS NOT NULL
    GROUP BY player_id, season_name
)
SELECT * EXCLUDE (tip, otip),
    if(tip > 0, (6000000000 * off_ball_runs + tip) // (2 * tip) / 100, NULL) AS off_ball_runs_per_30_tip,
    if(tip > 0, (6000000000 * passing_options + tip) // (2 * tip) / 100, NULL) AS passing_options_per_30_tip,
    if(tip > 0, (6000000000 * dangerous_options + tip) // (2 * tip) / 100, NULL) AS dangerous_options_per_30_tip,
    if(otip > 0, (6000000000 * on_ball_engagements + otip) // (2 * otip) / 100, NULL) AS engagements_per_30_otip
FROM sums
