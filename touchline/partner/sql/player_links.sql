-- In how many matches a partner player and one of ours wore the same shirt.
SELECT partner_player_id, player_id, count(DISTINCT match_id) AS score
FROM partner_lineups
JOIN mapped_matches USING (partner_match_id)
JOIN map_partner_teams USING (partner_team_id)
JOIN int_player_matches USING (match_id, team_id, shirt_number)
WHERE partner_player_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY ALL
