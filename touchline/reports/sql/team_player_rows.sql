SELECT *
FROM player_match_metrics
WHERE team_name = (
    SELECT team_name FROM player_match_metrics
    WHERE team_name IS NOT NULL GROUP BY team_name ORDER BY count(*) DESC, team_name LIMIT 1
)
