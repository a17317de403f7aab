WITH sides AS (
    SELECT DISTINCT match_id, side.id AS team_id, side.short_name AS team_name
    FROM (SELECT id AS match_id, unnest([home_team, away_team]) AS side FROM match_info)
)
SELECT format('{}-{}', match_id, player_id) AS player_match_id, match_id, player_id, team_id, team_name,
    player_short_name AS player_name, position_acronym, position_group, shirt_number,
    minutes_played, minutes_tip, minutes_otip, goals, yellow_cards, red_cards
FROM stg_match_players LEFT JOIN sides USING (match_id, team_id)
WHERE minutes_played > 0
