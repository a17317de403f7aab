WITH shooting AS (
    SELECT partner_match_id, team_id, count(*) AS n, sum(shots)::BIGINT AS shots, fsum(xg) AS xg
    FROM (SELECT DISTINCT * FROM partner_lineups) JOIN map_partner_teams USING (partner_team_id)
    GROUP BY ALL
)
SELECT match_id, team_id, team_name, team_minutes_tip, off_ball_runs, dangerous_options, partner_match_id,
    coalesce(n, 0) AS lineup_rows, shots, xg,
    round(300000 * shots // if(team_minutes_tip > 0, (team_minutes_tip * 10)::BIGINT, NULL) * 0.001, 2)::DOUBLE
        AS shots_per_30_tip
FROM team_match_summary
LEFT JOIN mapped_matches USING (match_id)
LEFT JOIN shooting USING (partner_match_id, team_id)
