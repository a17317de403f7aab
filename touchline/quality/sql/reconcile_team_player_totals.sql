WITH by_players AS (
    SELECT match_id, played.team_id, coalesce(sum(runs + passes + presses), 0)::BIGINT AS player_events
    FROM int_player_matches AS played
    LEFT JOIN (SELECT * FROM event_tallies WHERE by_player) USING (match_id, player_id)
    GROUP BY ALL
)
SELECT t.match_id, t.team_id, off_ball_runs + passing_options + on_ball_engagements AS team_events,
    player_events, team_events - player_events AS difference
FROM team_match_summary AS t
JOIN by_players AS p ON t.match_id = p.match_id AND t.team_id IS NOT DISTINCT FROM p.team_id
WHERE difference <> 0
