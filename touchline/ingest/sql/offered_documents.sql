-- The offered JSON files that are whole documents stored under their own id.
SELECT unnest(from_json(document, '{
    "id": "BIGINT", "date_time": "VARCHAR",
    "competition_edition": {"competition": {"name": "VARCHAR"}, "season": {"name": "VARCHAR"}},
    "home_team": {"id": "BIGINT", "short_name": "VARCHAR"},
    "away_team": {"id": "BIGINT", "short_name": "VARCHAR"},
    "home_team_score": "BIGINT", "away_team_score": "BIGINT",
    "stadium": {"name": "VARCHAR"}, "pitch_length": "DOUBLE", "pitch_width": "DOUBLE",
    "players": [{
        "id": "BIGINT", "team_id": "BIGINT", "number": "BIGINT",
        "short_name": "VARCHAR", "first_name": "VARCHAR", "last_name": "VARCHAR", "birthday": "VARCHAR",
        "player_role": {"acronym": "VARCHAR", "position_group": "VARCHAR"},
        "start_time": "VARCHAR", "end_time": "VARCHAR",
        "goal": "BIGINT", "own_goal": "BIGINT", "yellow_card": "BIGINT", "red_card": "BIGINT",
        "playing_time": {"total": {"minutes_played": "DOUBLE", "minutes_tip": "DOUBLE", "minutes_otip": "DOUBLE"}}
    }]
}')), path AS filename
FROM (SELECT path, CASE WHEN json_valid(content) THEN content END AS document FROM provider_files)
WHERE json_type(document, '$.id') IN ('BIGINT', 'UBIGINT')
    AND path = 'match_info/' || json_extract_string(document, '$.id') || '_match.json'
