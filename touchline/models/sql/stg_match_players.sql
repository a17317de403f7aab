SELECT match_id, id AS player_id, team_id,
    short_name AS player_short_name, first_name AS player_first_name, last_name AS player_last_name, birthday,
    number AS shirt_number, acronym AS position_acronym, position_group, start_time, end_time,
    goal AS goals, own_goal AS own_goals, yellow_card AS yellow_cards, red_card AS red_cards,
    minutes_played, minutes_tip, minutes_otip, _source_file
FROM (SELECT id AS match_id, filename AS _source_file, unnest(players, recursive := true) FROM match_info)
