SELECT team_id, player_in_possession_id AS passer_id, player_id AS receiver_id, count(*) AS options,
    count(*) FILTER (WHERE targeted) AS targeted, count(*) FILTER (WHERE received) AS received,
    count(*) FILTER (WHERE dangerous) AS dangerous_options,
    coalesce(fsum(xthreat), 0) AS xthreat, count(DISTINCT match_id) AS matches,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY team_id, player_in_possession_id) AS pct_of_passer_options
FROM dynamic_events
WHERE event_type = 'passing_option' AND team_id IS NOT NULL AND player_in_possession_id <> player_id
GROUP BY team_id, player_in_possession_id, player_id
