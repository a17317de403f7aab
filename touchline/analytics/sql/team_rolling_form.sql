WITH windows AS (
    SELECT team_id, match_id, match_date, count(*) OVER recent AS matches_in_window,
        sum((team_minutes_tip * 10)::BIGINT) OVER recent AS tip,
        sum((team_minutes_otip * 10)::BIGINT) OVER recent AS otip,
        sum(off_ball_runs) OVER recent AS runs, sum(on_ball_engagements) OVER recent AS presses
    FROM team_match_summary
    WHERE team_id IS NOT NULL AND match_date IS NOT NULL
    WINDOW recent AS (PARTITION BY team_id ORDER BY match_date, match_id ROWS 4 PRECEDING)
)
SELECT team_id, match_id, match_date, matches_in_window, tip / 10 AS minutes_tip, otip / 10 AS minutes_otip,
    runs::BIGINT AS off_ball_runs, presses::BIGINT AS on_ball_engagements,
    if(tip > 0, (60000 * runs + tip) // (2 * tip) / 100, NULL) AS off_ball_runs_per_30_tip,
    if(otip > 0, (60000 * presses + otip) // (2 * otip) / 100, NULL) AS engagements_per_30_otip
FROM windows
