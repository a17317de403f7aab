SELECT player_id, max(player_name) AS player_name, count(DISTINCT match_id) AS matches, count(*) AS possessions,
    coalesce(fsum(duration), 0) AS seconds_on_ball, avg(duration) AS avg_seconds,
    coalesce(fsum(xshot), 0) AS xshot, coalesce(fsum(xloss), 0) AS xloss,
    count(*) FILTER (WHERE end_type = 'shot') AS shots,
    count(*) FILTER (WHERE end_type = 'possession_loss') AS losses
FROM dynamic_events
WHERE event_type = 'player_possession' AND player_id IS NOT NULL
GROUP BY player_id
