SELECT match_id, count(DISTINCT [team_id]) AS teams
FROM stg_match_players
WHERE minutes_played > 0
GROUP BY ALL
HAVING teams <> 2
