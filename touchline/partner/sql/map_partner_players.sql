SELECT partner_player_id, first(player_id ORDER BY score DESC, player_id) AS player_id,
    coalesce(max(score), 0) AS shared_matches, count(score) AS candidates
FROM (SELECT DISTINCT partner_player_id FROM partner_lineups WHERE partner_player_id IS NOT NULL)
LEFT JOIN player_links USING (partner_player_id)
GROUP BY partner_player_id
