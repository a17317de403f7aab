-- Team totals over all matches (overall) and per competition and season.
WITH sums AS (
    SELECT grouping(season_name) = 1 AS overall, competition_name, season_name, team_id,
        max(team_name) AS team_name, count(*) AS matches_in_sample,
        min(t.match_date) AS first_match_date, max(t.match_date) AS last_match_date,
        sum((team_minutes_tip * 10)::BIGINT) AS tip, sum((team_minutes_otip * 10)::BIGINT) AS otip,
        tip / 10 AS minutes_tip, otip / 10 AS minutes_otip,
        sum(COLUMNS('^(off_ball_runs|runs_in_behind|runs_received)$'))::BIGINT,
        sum((run_distance_m * 10)::BIGINT) / 10 AS run_distance_m,
        sum(COLUMNS('_(options|line|engagements|passes)$'))::BIGINT
    FROM team_match_summary AS t JOIN stg_matches USING (match_id)
    GROUP BY GROUPING SETS ((team_id), (competition_name, season_name, team_id))
)
SELECT * EXCLUDE (tip, otip),
    if(tip > 0, (60000 * off_ball_runs + tip) // (2 * tip) / 100, NULL) AS off_ball_runs_per_30_tip,
    if(tip > 0, (60000 * runs_in_behind + tip) // (2 * tip) / 100, NULL) AS runs_in_behind_per_30_tip,
    if(tip > 0, (60000 * passing_options + tip) // (2 * tip) / 100, NULL) AS passing_options_per_30_tip,
    if(tip > 0, (60000 * dangerous_options + tip) // (2 * tip) / 100, NULL) AS dangerous_options_per_30_tip,
    if(otip > 0, (60000 * on_ball_engagements + otip) // (2 * otip) / 100, NULL) AS engagements_per_30_otip,
    if(otip > 0, (60000 * counter_press_engagements + otip) // (2 * otip) / 100, NULL) AS counter_press_per_30_otip
FROM sums
