WITH judged AS (
    SELECT match_id, player_id, team_id,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM stg_match_players WHERE match_id = e.match_id AND player_id = e.player_id)
                THEN 'not_listed'
            WHEN NOT EXISTS (SELECT 1 FROM int_player_matches WHERE match_id = e.match_id AND player_id = e.player_id)
                THEN 'did_not_play'
            WHEN team_id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM stg_match_players
                WHERE match_id = e.match_id AND player_id = e.player_id AND team_id = e.team_id
            ) THEN 'other_team'
        END AS problem,
        events
    FROM (SELECT match_id, player_id, team_id, count(*) AS events FROM dynamic_events GROUP BY ALL) AS e
    WHERE player_id IS NOT NULL AND match_id IN (SELECT id FROM match_info WHERE len(players) > 0)
)
SELECT * FROM judged WHERE problem IS NOT NULL
